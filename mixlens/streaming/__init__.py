"""Structured Streaming jobs over the real-time revision stream."""
