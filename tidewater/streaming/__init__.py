"""Structured Streaming jobs over the message log, and the offset-based incremental batch update."""
