"""Load, merge and maintenance jobs for the staging tables."""
