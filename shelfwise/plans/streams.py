"""Streaming jobs run to completion over a table folder.

Each job streams the feed files found in ``location`` (``<feed>.parquet`` or
``<feed>-<part>.parquet``) with an available-now trigger, uses the tables in
the same folder as its fixed snapshot, and returns its result table as
written.  Call the functions in ``shelfwise.streaming`` with
``available_now=False`` to keep them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.streaming import desk, feeds, members


def stream_status_updates_ingest(spark: SparkSession, location: str,
                                 output: str | None = None) -> DataFrame:
    return feeds.ingest_status_updates(spark, location, output)


def stream_availability(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return feeds.availability(spark, location, location, output)


def stream_daily_circulation(spark: SparkSession, location: str,
                             output: str | None = None) -> DataFrame:
    return feeds.daily_circulation(spark, location, output)


def stream_replay_stock(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return desk.replay_stock(spark, location, location, output)


def stream_issue_books(spark: SparkSession, location: str, output: str | None = None,
                       as_of=None) -> DataFrame:
    return desk.issue_books(spark, location, location, output, as_of=as_of)


def stream_register_members(spark: SparkSession, location: str, output: str | None = None,
                            as_of=None) -> DataFrame:
    return members.register_members(spark, location, location, output, as_of=as_of)
