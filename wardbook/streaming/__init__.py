"""Structured Streaming jobs over discharge files as they land."""
