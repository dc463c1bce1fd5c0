"""Arrival-driven refresh of the listening marts with Structured Streaming."""
