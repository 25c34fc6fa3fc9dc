"""Structured Streaming jobs that keep derived tables current as raw lines arrive."""
