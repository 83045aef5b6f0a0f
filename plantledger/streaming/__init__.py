"""Structured Streaming queries over the field logs."""
