"""Structured Streaming jobs over the search log and the search requests."""
