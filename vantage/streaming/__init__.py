"""Incremental monitors built on Structured Streaming."""
