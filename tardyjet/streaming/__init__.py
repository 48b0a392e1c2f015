"""Structured Streaming jobs over landing flight rows."""
