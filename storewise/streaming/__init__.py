"""Structured Streaming versions of the order and inventory jobs."""
