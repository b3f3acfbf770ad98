"""Structured Streaming and incremental loads built on an exactly-once batch log."""
