"""Structured Streaming jobs over arriving filing rows."""
