"""Structured Streaming forms of the loader and of the trade-version table."""
