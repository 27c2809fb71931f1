"""Readers: stored tables, the poll-file landing folder and stored vendor replies."""
