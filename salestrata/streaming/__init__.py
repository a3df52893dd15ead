"""Streaming jobs that update tables as loads arrive, with exactly-once semantics."""
