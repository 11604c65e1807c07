"""Structured Streaming jobs over the click and item topics."""
