"""Structured Streaming jobs over the poll landing folder and the landed bars."""
