"""Structured Streaming jobs over the fetched listing pages."""
