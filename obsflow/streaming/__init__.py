"""Structured Streaming jobs and the helpers that run and record them."""
