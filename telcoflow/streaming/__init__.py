"""Continuous ingestion of feed files with Structured Streaming."""

__all__ = [
]
