"""Structured Streaming jobs over landed purchase lines."""
