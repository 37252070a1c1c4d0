"""Event analytics on Spark: windows, rankings, joins, lateness and event sequences.

Every operator is a plain function from DataFrames to DataFrames. Jobs in
``eventide.plans`` read the raw event tables and compose those operators; the
``eventide.streaming`` package runs the same jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming"]
