"""Incremental loads of the landing folder with Structured Streaming."""
