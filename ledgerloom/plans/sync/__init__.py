"""End-to-end syncs from logged responses to staging."""
