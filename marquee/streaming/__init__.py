"""Structured Streaming jobs that update tables as exports and feed rows arrive."""
