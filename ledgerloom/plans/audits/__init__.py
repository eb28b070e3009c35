"""Data quality audits for raw records and staging tables."""
