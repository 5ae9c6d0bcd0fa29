"""Streaming jobs over desk events and borrow requests.

* ``replay_stock`` replays issues and returns per book as they stream in,
  carrying each book's stock from batch to batch.
* ``issue_books`` decides borrow requests batch by batch with the same
  outcomes as the batch job, carrying stock and the last transaction id.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.expressions import ISSUE, LOAN_DAYS, RETURN, as_date
from shelfwise.operators import stock as ST
from shelfwise.sources.schemas import LOANS
from shelfwise.sources.tables import cut_lineage, materialise, read_table, release
from shelfwise.streaming.common import (
    await_done, epoch_path, init_epochs, latest_per_key, prefer_rocksdb_state, read_earlier,
    read_epochs, run_location, stream_table, trigger_options, write_epoch)

REPLAY_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                              T.StructField("book_id", T.LongType()),
                              T.StructField("granted", T.BooleanType()),
                              T.StructField("available_after", T.IntegerType())])
CLOSING_SCHEMA = T.StructType([T.StructField("book_id", T.LongType()),
                               T.StructField("available_copies", T.IntegerType())])


def replay_stock(spark: SparkSession, source: str, snapshot: str, output: str | None = None,
                 available_now: bool = True, interval: str = "1 minute",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Write one row per taking-part desk event to ``<output>/replay``.

    Events are deduplicated by seq against every earlier batch and replayed
    with the batch job's prefix scan, so a hot book is split over many tasks.
    A batch starts from each book's stock after its last earlier event, or
    from the fixed books snapshot; only that closing stock is carried on.
    Both tables are written per epoch: a replayed epoch reads earlier epochs
    only and overwrites its own folders.
    """
    out = run_location(spark, output, "stream_replay_stock")
    prefer_rocksdb_state(spark)
    opening = read_table(spark, snapshot, "books").select("book_id", "available_copies")
    init_epochs(spark, f"{out}/replay", REPLAY_SCHEMA)
    init_epochs(spark, f"{out}/closing", CLOSING_SCHEMA)
    newest = partial(latest_per_key, keys=["book_id"])

    def replay(batch: DataFrame, epoch_id: int) -> None:
        closing = newest(read_earlier(spark, f"{out}/closing", CLOSING_SCHEMA, epoch_id, newest))
        stock = (opening.join(closing.withColumnRenamed("available_copies", "_carried"), "book_id", "left")
                 .select("book_id", F.coalesce("_carried", "available_copies").alias("available_copies")))
        # the scan reads its events twice, the stream's state must be read once
        events = materialise(batch, "desk-events")
        write_epoch(ST.replay_steps(ST.steps_from_opening_stock(stock, events)), f"{out}/replay", epoch_id)
        release(events)
        replayed = spark.read.schema(REPLAY_SCHEMA).parquet(epoch_path(f"{out}/replay", epoch_id))
        write_epoch(replayed.groupBy("book_id").agg(F.max_by("available_after", "seq").alias("available_copies")),
                    f"{out}/closing", epoch_id)

    events = (stream_table(spark, source, "stock_events", max_files_per_trigger)
              .dropDuplicates(["seq"]).filter(F.col("kind").isin(ISSUE, RETURN))
              .select("seq", "book_id", "kind"))
    query = (events.writeStream.foreachBatch(replay)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(**trigger_options(available_now, interval)).start())
    if not available_now:
        return query
    await_done(query)
    return read_epochs(spark, f"{out}/replay", REPLAY_SCHEMA).drop("epoch")


OUTCOME_SCHEMA = T.StructType([T.StructField("request_seq", T.LongType()),
                               T.StructField("reason", T.StringType()),
                               T.StructField("message", T.StringType()),
                               T.StructField("transaction_id", T.LongType())])
ISSUED_SCHEMA = T.StructType([T.StructField("request_seq", T.LongType()),
                              T.StructField("book_id", T.LongType()),
                              T.StructField("transaction_id", T.LongType())])


def issue_books(spark: SparkSession, source: str, snapshot: str, output: str | None = None,
                as_of=None, loan_days: int = LOAN_DAYS, available_now: bool = True,
                interval: str = "1 minute",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Decide borrow requests as they stream in, batch by batch.

    Each batch starts from the snapshot stock minus every copy issued in
    earlier epochs, and numbers its issues after the largest id so far.  The
    issued rows of all epochs are bounded by the total stock of the snapshot,
    so reading them back per batch stays cheap however long the stream runs.
    Outcomes, new loans and issued rows are written per epoch; a replayed
    epoch reads only earlier epochs and overwrites its own folders, so a
    restart never reissues a copy.
    """
    out = run_location(spark, output, "stream_issue_books")
    today = as_date(as_of)
    books = read_table(spark, snapshot, "books")
    members = read_table(spark, snapshot, "members")
    first_top = read_table(spark, snapshot, "loans").agg(
        F.coalesce(F.max("transaction_id"), F.lit(0)).alias("top")).first()["top"]
    for base, schema in ((f"{out}/issued", ISSUED_SCHEMA), (f"{out}/outcomes", OUTCOME_SCHEMA),
                         (f"{out}/loans", LOANS)):
        init_epochs(spark, base, schema)

    def decide(batch: DataFrame, epoch_id: int) -> None:
        issued_before = read_earlier(spark, f"{out}/issued", ISSUED_SCHEMA, epoch_id)
        used = issued_before.groupBy("book_id").agg(F.count(F.lit(1)).alias("_used"))
        stock = (books.select("book_id", "available_copies").join(used, "book_id", "left")
                 .select("book_id", (F.col("available_copies") - F.coalesce("_used", F.lit(0)))
                         .cast("int").alias("available_copies")))
        top = issued_before.select(F.greatest(F.coalesce(F.max("transaction_id"), F.lit(0)),
                                              F.lit(first_top))).scalar()
        decided = ST.number_issues(ST.classify_requests(books, members, batch, stock=stock),
                                   top + 1)
        decided = cut_lineage(decided)
        write_epoch(decided.filter(F.col("reason") == "issued")
                    .select("request_seq", "book_id", "transaction_id"), f"{out}/issued", epoch_id)
        write_epoch(decided.select("request_seq", "reason", "message", "transaction_id"),
                    f"{out}/outcomes", epoch_id)
        write_epoch(ST.new_loans(decided, today, loan_days), f"{out}/loans", epoch_id)

    requests = stream_table(spark, source, "issue_requests", max_files_per_trigger)
    query = (requests.writeStream.foreachBatch(decide)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(**trigger_options(available_now, interval)).start())
    if not available_now:
        return query
    await_done(query)
    return read_epochs(spark, f"{out}/outcomes", OUTCOME_SCHEMA).drop("epoch")
