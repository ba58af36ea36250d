"""Structured Streaming jobs over arriving clinical results."""
