"""Structured Streaming jobs that keep master and its rollups current."""
