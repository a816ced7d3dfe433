"""Structured Streaming jobs over arriving complaint deliveries."""
