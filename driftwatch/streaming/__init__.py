"""Structured Streaming jobs over the landing tables (config uploads, service responses)."""
