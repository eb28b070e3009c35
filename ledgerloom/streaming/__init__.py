"""Structured Streaming jobs that update targets as files arrive, with exactly-once semantics across restarts."""
