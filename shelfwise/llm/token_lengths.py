"""Token counts of a collection for every context limit, from one exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.pieces import codec
from shelfwise.sources.tables import materialise

#: Lengths summed in one window; longer histograms are summed block by block.
_BLOCK = 4096


def length_histogram(docs: DataFrame, model: bytes) -> DataFrame:
    """(n_tokens, n_docs): how many documents encode to each number of tokens,
    begin and end tokens included.  Null and empty texts have those two alone;
    repeated rows count each time; an empty table gives no rows.  The histogram
    is a written table, so that reading it again does not encode the texts again."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = codec(model).encode
        for batch in batches:
            yield pd.Series([len(encode(text or "")) // 4 for text in batch], dtype="int64")

    lengths = docs.select(count("text").alias("n_tokens"))
    return materialise(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")), "length-histogram")


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each possible context limit means for the collection.

    One row per length that occurs, taken as a limit: ``n_docs`` of exactly
    that length, ``n_longer`` documents that the limit cuts, ``tokens_longer``
    in them, ``tokens_kept`` when every document is cut at the limit,
    ``total_tokens`` of all, and ``share_within``, the share of documents that
    fit.  The smallest limit with a share of q or more is the q-quantile of
    length.  Between two rows, tokens_kept grows by n_longer per token.
    """
    histogram = histogram.withColumn("_block", F.expr(f"n_tokens div {_BLOCK}"))
    tokens = F.col("n_tokens") * F.col("n_docs")
    blocks = histogram.groupBy("_block").agg(F.sum("n_docs").alias("_docs"), F.sum(tokens).alias("_tokens"))
    # one row per block: the longest document's length over the block size bounds this window
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    blocks = blocks.select("_block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in ("_docs", "_tokens")],
                           *[F.sum(c).over(everything).alias(f"{c}_all") for c in ("_docs", "_tokens")])
    above = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = lambda value, later: F.coalesce(F.sum(value).over(above), F.lit(0)) + F.col(later)
    return (histogram.join(blocks, "_block")
            .withColumn("n_longer", longer(F.col("n_docs"), "_docs_later"))
            .withColumn("tokens_longer", longer(tokens, "_tokens_later"))
            .select("n_tokens", "n_docs", "n_longer", "tokens_longer",
                    (F.col("_tokens_all") - F.col("tokens_longer") + F.col("n_tokens") * F.col("n_longer")).alias("tokens_kept"),
                    F.col("_tokens_all").alias("total_tokens"),
                    (1 - F.col("n_longer") / F.col("_docs_all")).alias("share_within")))
