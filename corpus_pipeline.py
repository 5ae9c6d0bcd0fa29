"""Preparation of a document collection for training, from raw texts to piece ids.

``run(spark, location)`` takes ``documents`` (doc_id, text and any other
columns) through ``STAGES`` in order.  Each stage is written as a table before
the next one reads it, so a lost executor costs one stage's tasks at most.
Null texts stay null until they are encoded as empty ones; empty tables pass
through; columns other than text are kept as they are whatever their names,
but ``n_chars`` follows the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, line_dedup, near_duplicates, pieces, toxicity
from shelfwise.llm.common import ROW_KEY, join_on_row_key, read_documents, with_row_key
from shelfwise.sources.tables import materialise, release, table_path

TOXIC = 0.7


def _aside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``step`` with all columns but doc_id and text under names that it cannot use itself."""
    others = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    out = step(docs.withColumnsRenamed(others))
    return out.select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leave out documents whose learned toxicity score is 0.7 or more."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(location, "labels")))
    return _aside(docs, lambda d: toxicity.score(d, model).filter(F.col("toxicity") < TOXIC))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Take out lines that ten documents or more share."""
    kept = _aside(docs, line_dedup.drop_shared_lines)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of exact and near copies.

    Documents without any words are one group.
    """
    keep = near_duplicates.similar_documents(docs).filter("keep").select(*ROW_KEY).distinct()
    return _aside(docs, lambda d: join_on_row_key(with_row_key(d), keep, "left_semi").dropDuplicates(ROW_KEY))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    benchmark = spark.read.parquet(table_path(location, "benchmark"))
    leaks = decontamination.benchmark_passages(docs, benchmark).select(*ROW_KEY).distinct()
    return _aside(docs, lambda d: join_on_row_key(with_row_key(d), leaks, "left_anti"))


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Piece ids of every document, their number, and whether they decode to the same text."""
    coded = pieces.encode_documents(docs.select("doc_id", "text"), pieces.read_model(), decode=True)
    return coded.select("doc_id", "piece_ids", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("shared lines", drop_shared_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece ids", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents of a table folder; the last stage's table."""
    docs = read_documents(spark, location)
    for name, stage in STAGES:
        done = materialise(stage(spark, docs, location), f"corpus-{name.replace(' ', '-')}")
        release(docs)
        docs = done
    return docs
