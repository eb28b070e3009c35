"""Validation and flattening of raw records into typed tables."""
