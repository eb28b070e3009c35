"""Reports on the fetch log."""
