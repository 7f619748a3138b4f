"""Structured Streaming jobs over the quote topic."""
