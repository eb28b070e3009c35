"""Data quality audits for extracts, raw records and staging tables."""
