"""Structured Streaming jobs over a file source. All can be stopped and restarted with exactly-once semantics."""
