"""Windowed analytics on one-minute market quotes, written as Spark DataFrame jobs.

The package turns poll files, stored vendor replies and landed quote tables into
typed bars, computes each symbol's moving average, profit, relative strength index
and traded volume over sliding and tumbling windows, ranks the symbols of every
window and writes the rankings as text files, tables or console output. The same
operators run on batch tables and, through Structured Streaming, on live folders.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
