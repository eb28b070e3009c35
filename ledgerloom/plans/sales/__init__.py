"""Sales, product, customer and receivables reports."""
