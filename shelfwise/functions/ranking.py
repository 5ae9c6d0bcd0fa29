"""Ranking helpers that stay correct and balanced when one group is huge.

A plain ``Window.partitionBy(g)`` sends every row of a group to one task.  With
a group holding a large share of the data (a hot book, an institutional
account, a low-cardinality membership type) that task dominates the job.  The
helpers here compute the same answers from small histograms and bounded
partitions instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.sources.tables import cut_lineage


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating NULL as equal to NULL; keeps one copy of ``cols``."""
    left_a, right_a = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in cols])
    right_rest = [F.col(f"_r.{c}") for c in right.columns if c not in cols]
    return left_a.join(right_a, cond, how).select(
        *[F.col(f"_l.{c}") for c in left.columns], *right_rest)


# Tables up to this many rows (small key and value columns) are broadcast when
# their size has been counted; larger ones are joined by shuffle.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` materialised in the checkpoint folder and hinted for broadcast
    when it has at most ``max_rows`` rows; otherwise returned for a shuffle
    join (where adaptive execution splits skewed partitions).

    Use it for per-key summaries (one row per book or member) joined back to
    a fact table whose keys are skewed: the broadcast keeps a hot key from
    landing in one task, and the count proves the broadcast's size.
    """
    fixed = cut_lineage(df)
    return F.broadcast(fixed) if fixed.count() <= max_rows else fixed


#: Rows of a few short columns that one task should sort or hash at a time.
ROWS_PER_TASK = 500_000


def parts_for(table: DataFrame) -> int:
    """Into how many parts to deal rows made from ``table``'s, so that a task's memory doesn't grow with the table.

    0 for tables that are small enough for any number of parts.  Count stored
    tables: that reads hardly more than their footers.
    """
    return parts_for_rows(table.sparkSession, table.count())


def parts_for_rows(spark: SparkSession, rows: int) -> int:
    """``parts_for`` a known number of rows."""
    parts = -(-rows // ROWS_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return 0
    return max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))


def deal(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into ``parts`` parts, which adaptive execution then leaves apart; unchanged for 0 parts.

    Use it before a join or aggregation on ``keys`` of which none is hot.
    """
    return df.repartition(parts, *keys) if parts else df


def dealt_lookup(lookup: DataFrame, stored: DataFrame) -> DataFrame:
    """``lookup``, made from the ``stored`` table, for a join that doesn't broadcast it where that table is large.

    By the size of its files, a table of some million keys may seem small enough
    to broadcast, which takes a gigabyte on every executor.
    """
    return lookup.hint("merge") if stored.count() > ROWS_PER_TASK else lookup


#: A key counts as hot when it holds more than one of this many parts of all rows.
HOT_PARTS = 200


def hot_keys(facts: DataFrame, key: str) -> list[int]:
    """The keys, fewer than ``HOT_PARTS``, that each hold more than that part of the rows with a key."""
    total = facts.agg(F.count(key)).first()[0]
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))  # in this form, kept counts of all rows are found
    return sorted(r[key] for r in counts.filter(F.col(key).isNotNull() & (F.col("_n") * HOT_PARTS > total)).collect())


def join_hot_keys(facts: DataFrame, lookup: DataFrame, key: str, hot: list[int], how: str = "inner",
                  parts: int = 0) -> DataFrame:
    """``facts`` joined to ``lookup`` (one row per whole-number ``key``) although the ``hot`` keys hold many rows.

    The hot keys' few lookup rows are broadcast.  Should the rest need a shuffle,
    rows with a hot or null key, which match nothing there, are dealt over all
    tasks by a hash of the row instead.  Other rows carry their key once.
    ``how`` is inner, left or left_semi; ``parts`` is for ``deal``.
    """
    columns = [c for c in lookup.columns if c != key]
    found = F.struct(F.lit(True).alias("known"), *columns)
    is_hot = F.col(key).isin(hot)
    apart = F.col(key).isNull() | is_hot
    few = lookup.filter(is_hot).select(key, found.alias("_few"))
    rest = lookup.filter(~is_hot).select(F.col(key).alias("_key"), F.lit(False).alias("_apart"), found.alias("_rest"))
    spread = F.when(apart, F.xxhash64(*facts.columns)).otherwise(F.col(key))
    spread_out = facts.withColumns(
        {"_key": spread, "_apart": apart, key: F.when(apart, F.col(key))})
    joined = (deal(spread_out, parts, "_key").join(rest, ["_key", "_apart"], "left").join(F.broadcast(few), key, "left")
              .withColumns({"_found": F.coalesce("_few", "_rest"),
                            key: F.when(F.col("_apart"), F.col(key)).otherwise(F.col("_key"))}))
    kept = joined if how == "left" else joined.filter(F.col("_found").isNotNull())
    return kept.select(*facts.columns, *([] if how == "left_semi" else [F.col(f"_found.{c}").alias(c) for c in columns]))


def salted_top_n(df: DataFrame, group_cols: list[str], order: list[Column],
                 limit: Column | int, salt_from: list[str], buckets: int = 64,
                 rank_col: str = "_rank") -> DataFrame:
    """First ``limit`` rows of each group in ``order``, with a per-row limit allowed.

    Rows are first ranked inside (group, salt) sub-groups, keeping at most
    ``limit`` per sub-group, then the survivors are ranked per group.  The
    group's true first ``limit`` rows are always among the survivors, so the
    answer is exact while no task sees more than one sub-group's rows plus
    ``buckets * limit`` candidates.  ``order`` must be a total order.
    """
    lim = F.lit(limit) if isinstance(limit, int) else limit
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(buckets))
    first = (df.withColumn("_salt", salt)
             .withColumn("_sub_rank",
                         F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
             .filter(F.col("_sub_rank") <= lim)
             .drop("_sub_rank", "_salt"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
            .filter(F.col(rank_col) <= lim))


def count_ahead(df: DataFrame, group_cols: list[str], score: str,
                out: str = "_ahead") -> DataFrame:
    """Add ``out``: rows of the same group with a strictly higher ``score``.

    Computed from a (group, score) histogram, so the window only ever holds one
    row per distinct score of a group.  Groups compare NULL-safely.
    """
    hist = df.groupBy(*group_cols, score).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*group_cols).orderBy(F.col(score).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.withColumn(out, F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    return null_safe_join(df, hist, [*group_cols, score])


def position_in_group(df: DataFrame, group_cols: list[str], score: str, row_id: str,
                      out: str = "_position", block_bits: int = 12) -> DataFrame:
    """Add ``out``: the 0-based position of each row in its group when ordered by
    ``score`` descending, then ``row_id`` ascending (``row_id`` unique per group).

    position = rows with a higher score
             + rows with the same score in lower id blocks
             + rank inside the row's own id block.
    Every window holds either one row per distinct score, one row per id block,
    or one block of at most ``2**block_bits`` ids, so a huge group never lands
    in a single task.
    """
    ranked = count_ahead(df, group_cols, score, out="_ahead")
    ranked = ranked.withColumn("_block", F.shiftright(F.col(row_id), block_bits))
    blocks = ranked.groupBy(*group_cols, score, "_block").agg(F.count(F.lit(1)).alias("_n"))
    wb = (Window.partitionBy(*group_cols, score).orderBy("_block")
          .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_block_before", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    ranked = null_safe_join(ranked, blocks, [*group_cols, score, "_block"])
    wi = Window.partitionBy(*group_cols, score, "_block").orderBy(row_id)
    return (ranked.withColumn(out, F.col("_ahead") + F.col("_block_before")
                              + F.row_number().over(wi) - 1)
            .drop("_ahead", "_block", "_block_before"))


def number_in_order(df: DataFrame, order_col: str, out: str = "_ordinal",
                    partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... in ``order_col`` order (values unique).

    The rows are range-partitioned by ``order_col`` into balanced buckets,
    numbered inside each bucket, and shifted by the sizes of all earlier
    buckets (a table with one row per bucket).  The numbered rows are
    checkpointed so that a recomputation cannot renumber them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
              .withColumn("_bucket", F.spark_partition_id())
              .withColumn("_in_bucket", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_bucket").cast("long"), 33)))
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    return (tagged.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, F.col("_offset") + F.col("_in_bucket") + 1)
            .drop("_bucket", "_in_bucket", "_offset"))
