"""Structured Streaming jobs over landed weather poll files."""
