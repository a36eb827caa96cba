"""Readers and writers: stored tables, the message log, the grid service and plan outputs."""
