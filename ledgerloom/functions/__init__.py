"""Column expressions shared by the operators. All use built-in Spark functions, and none raises on invalid data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` for use in a ``select`` so it is evaluated once per row, however often it is used downstream.

    The optimizer inlines a projected expression into every filter that references it, but not through a generator.
    """
    return F.explode(F.array(expr))
