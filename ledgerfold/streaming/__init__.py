"""Structured Streaming jobs that incrementally update stored tables from trades and quotes."""
