"""keyflow: event-log analytics on Spark, in batch and as streams.

The package turns delimited text feeds into typed tables and offers composable
DataFrame operators for running and windowed counts, threshold alerts, the
longest call per station and window, per-key elapsed time, delayed and
cancellable alerts, routing, lookup enrichment and formatted reports.

Layout:
  functions/  column expressions (splitting, number checks, time formatting, messages)
  sources/    readers for the landed tables, line feeds, text files and JDBC
  operators/  DataFrame -> DataFrame building blocks
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming forms of the jobs, with state and recovery
"""

__version__ = "0.1.0"
