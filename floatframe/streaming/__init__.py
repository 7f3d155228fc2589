"""Structured Streaming jobs that keep stored tables up to date, with exactly-once semantics across restarts."""
