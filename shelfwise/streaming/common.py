"""Stream sources, epoch-keyed sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.tables import declared_schema, new_output_location

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Epochs after which the earlier ones are written together.  A stream must keep
#: the value that it was started with.
FOLD_EVERY = 32


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (every seen sequence number) off the JVM heap
    unless the session already chose a state store provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def stream_table(spark: SparkSession, location: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of ``table`` arriving in ``location``, oldest files first.

    They may come as single files named ``<table>.parquet`` or
    ``<table>-<part>.parquet``, or as part files in folders of such names.
    """
    reader = spark.readStream.schema(declared_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{location.rstrip('/')}/{table}*.parquet")


def run_location(spark: SparkSession, output: str | None, job: str) -> str:
    return output or new_output_location(spark, job)


def epoch_path(base: str, epoch_id: int | str) -> str:
    return f"{base.rstrip('/')}/epoch={epoch_id}"


def write_epoch(df: DataFrame, base: str, epoch_id: int) -> None:
    """Write one micro-batch's rows as its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(epoch_path(base, epoch_id))


def read_epochs(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """All epoch folders under ``base``, with an ``epoch`` column.  An empty
    epoch -1 folder must exist."""
    return _read_folders(spark, base, schema, "*")


def _read_folders(spark: SparkSession, base: str, schema: T.StructType, *epochs) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    return (spark.read.schema(full).option("basePath", base)
            .parquet(*[epoch_path(base, epoch) for epoch in epochs]))


def read_earlier(spark: SparkSession, base: str, schema: T.StructType, epoch_id: int,
                 fold: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Rows of all epochs before ``epoch_id``, with an ``epoch`` column.

    However long a stream runs, a batch reads at most ``FOLD_EVERY`` epoch
    folders: every so many epochs, ``fold`` of all earlier rows is written as one
    table beside them, dated by the last epoch in it.  Folder names follow from
    the epoch, so nothing is listed, and a batch that is repeated after a stop
    writes the same table again.
    """
    start = epoch_id - epoch_id % FOLD_EVERY

    def since(first: int, end: int) -> DataFrame:
        if not first:
            return _read_folders(spark, base, schema, -1, *range(end))
        folded = (spark.read.schema(schema).parquet(_folded_path(base, first))
                  .withColumn("epoch", F.lit(first - 1).cast("long")))
        return folded.unionByName(_read_folders(spark, base, schema, *range(first, end))) if end > first else folded

    if start and epoch_id == start:
        (fold(since(start - FOLD_EVERY, start)).select(*schema.fieldNames())
         .write.mode("overwrite").parquet(_folded_path(base, start)))
    return since(start, epoch_id)


def _folded_path(base: str, end: int) -> str:
    return f"{base.rstrip('/')}-folded/before={end}"


def init_epochs(spark: SparkSession, base: str, schema) -> None:
    """Create the empty epoch -1 folder so that readers always find a table."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(epoch_path(base, -1))


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Values from the highest epoch per key: the current content of an
    update-mode table kept as epoch deltas (a map-side combinable max)."""
    values = [c for c in df.columns if c not in keys and c != "epoch"]
    return (df.groupBy(*keys).agg(F.max(F.struct("epoch", *values)).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))


def await_done(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def trigger_options(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}
