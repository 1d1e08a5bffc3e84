"""Streaming variants of the report, on Structured Streaming."""
