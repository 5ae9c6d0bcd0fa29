"""Streaming jobs over the status feed and the desk event feed.

* ``ingest_status_updates`` lands the status feed exactly once.
* ``availability`` keeps book stock current as returns stream in.
* ``daily_circulation`` counts desk issues and returns per UTC day.

None uses a watermark: late rows must count whenever they arrive.  The
deduplication state therefore holds every sequence number seen; it lives in
the RocksDB state store so it can outgrow executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.expressions import ISSUE, RETURN, utc_day
from shelfwise.operators.stock import is_return
from shelfwise.sources.schemas import LOAN_STATUS_UPDATES
from shelfwise.sources.tables import read_table
from shelfwise.streaming.common import (
    await_done, init_epochs, latest_per_key, prefer_rocksdb_state, read_epochs, run_location,
    stream_table, trigger_options, write_epoch)

STATUS_UPDATES_INGEST_SQL = """
SELECT DISTINCT * FROM loan_status_updates
"""

AVAILABILITY_SQL = """
WITH r AS (
  SELECT book_id, count(*) AS n FROM (SELECT DISTINCT * FROM loan_status_updates)
  WHERE old_status IS NOT NULL AND old_status <> 'Returned' AND new_status = 'Returned'
    AND book_id IS NOT NULL
  GROUP BY book_id)
SELECT b.book_id, CAST(b.available_copies + r.n AS INTEGER) AS available_copies
FROM books b JOIN r ON r.book_id = b.book_id
"""

DAILY_CIRCULATION_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, kind, count(*) AS event_count
FROM (SELECT DISTINCT * FROM stock_events)
WHERE kind IN ('issue', 'return')
GROUP BY 1, 2
"""

STOCK_SCHEMA = T.StructType([T.StructField("book_id", T.LongType()),
                             T.StructField("available_copies", T.IntegerType())])
DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                             T.StructField("kind", T.StringType()),
                             T.StructField("event_count", T.LongType())])


def ingest_status_updates(spark: SparkSession, source: str, output: str | None = None,
                          available_now: bool = True, interval: str = "1 minute",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each update_seq of the status feed once to ``<output>/landing``.

    Re-deliveries are dropped against every earlier batch; late rows are kept.
    The Parquet file sink commits each batch through its own log, so a
    restart from the checkpoint neither loses nor repeats rows.
    """
    out = run_location(spark, output, "stream_status_updates_ingest")
    prefer_rocksdb_state(spark)
    feed = stream_table(spark, source, "loan_status_updates", max_files_per_trigger)
    query = (feed.dropDuplicates(["update_seq"]).writeStream.format("parquet")
             .option("path", f"{out}/landing").option("checkpointLocation", f"{out}/_checkpoint")
             .outputMode("append").trigger(**trigger_options(available_now, interval)).start())
    if not available_now:
        return query
    await_done(query)
    return spark.read.schema(LOAN_STATUS_UPDATES).parquet(f"{out}/landing")


def availability(spark: SparkSession, source: str, snapshot: str, output: str | None = None,
                 available_now: bool = True, interval: str = "1 minute",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<output>/stock`` current: snapshot stock plus returns so far.

    The per-book return count lives in the state store (update mode).  Each
    batch joins only the books whose count changed to the fixed books
    snapshot and writes them as that epoch's delta; the current stock is the
    latest delta per book.
    """
    out = run_location(spark, output, "stream_availability")
    prefer_rocksdb_state(spark)
    books = read_table(spark, snapshot, "books").select("book_id", "available_copies")
    base = f"{out}/stock"
    init_epochs(spark, base, STOCK_SCHEMA)
    returns = (stream_table(spark, source, "loan_status_updates", max_files_per_trigger)
               .dropDuplicates(["update_seq"])
               .filter(is_return() & F.col("book_id").isNotNull())
               .groupBy("book_id").agg(F.count(F.lit(1)).alias("returns")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        changed = (batch.join(books, "book_id")
                   .select("book_id", (F.col("available_copies") + F.col("returns"))
                           .cast("int").alias("available_copies")))
        write_epoch(changed, base, epoch_id)

    query = (returns.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(**trigger_options(available_now, interval)).start())
    if not available_now:
        return query
    await_done(query)
    return current_stock(spark, out)


def current_stock(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(read_epochs(spark, f"{output}/stock", STOCK_SCHEMA), ["book_id"])


def daily_circulation(spark: SparkSession, source: str, output: str | None = None,
                      available_now: bool = True, interval: str = "1 minute",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<output>/daily`` current: desk issues and returns per UTC day.

    Late events update their own day whenever they arrive (no watermark; the
    state is one counter per day and kind).
    """
    out = run_location(spark, output, "stream_daily_circulation")
    prefer_rocksdb_state(spark)
    base = f"{out}/daily"
    init_epochs(spark, base, DAILY_SCHEMA)
    counts = (stream_table(spark, source, "stock_events", max_files_per_trigger)
              .dropDuplicates(["seq"])
              .filter(F.col("kind").isin(ISSUE, RETURN))
              .groupBy(utc_day(F.col("event_time")).alias("day"), "kind")
              .agg(F.count(F.lit(1)).alias("event_count")))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda batch, epoch_id: write_epoch(batch, base, epoch_id))
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(**trigger_options(available_now, interval)).start())
    if not available_now:
        return query
    await_done(query)
    return latest_per_key(read_epochs(spark, base, DAILY_SCHEMA), ["day", "kind"])
