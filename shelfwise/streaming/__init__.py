"""Structured Streaming versions of the change operators.

Each job reads a feed as a file stream, keeps its state in Spark's state store
or in epoch-keyed tables, and writes through an exactly-once path: the
Parquet file sink (append-only results), or ``foreachBatch`` writing one
folder per epoch so that a replayed epoch overwrites its own earlier attempt.
"""
