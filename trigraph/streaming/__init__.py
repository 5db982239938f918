"""Structured Streaming jobs that maintain triangle counts incrementally."""
