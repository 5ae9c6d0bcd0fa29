"""Runnable jobs: each reads a table folder and returns (and, for upkeep jobs,
writes) its result.  Every job takes ``(spark, location)`` first; options are
keyword arguments with the library's defaults."""
