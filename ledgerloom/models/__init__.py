"""Models trained on the staged tables. Results are deterministic regardless of input partitioning."""
