"""Structured Streaming jobs over a stream of landed change messages."""
