"""Structured Streaming jobs that incrementally update tables as fact rows arrive."""
