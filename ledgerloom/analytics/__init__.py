"""Sales, product, customer and receivables analytics built on the staging tables.

Functions that take invoice lines expect the output of :func:`ledgerloom.operators.lines.current_lines`, with a
``day`` column for date-based calculations.
"""
