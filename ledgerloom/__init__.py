"""Build staging tables, audits and sales analytics on Spark from an accounting service's paginated JSON exports."""

__version__ = "0.1.0"
