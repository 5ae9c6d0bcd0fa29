"""What the document operators share: reading texts, row keys and finding patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import table_path

SPACES = " \t\n\x0b\x0c\r"

#: Names a document row inside a job: repeated ids with different texts stay apart.
ROW_KEY = ["doc_id", "_text_hash"]


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(table_path(location, "documents"))


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of every row; a null text counts as empty, other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def with_row_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_text_hash", F.xxhash64(F.coalesce(F.col("text"), F.lit(""))))


def join_on_row_key(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join per-document results to documents; a null doc_id matches a null doc_id."""
    r = right.select(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash"),
                     *[c for c in right.columns if c not in ROW_KEY])
    return left.join(r, (F.col("_text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")),
                     how).drop("_id", "_hash")


def fold(column: str, parts: int) -> Column:
    """crc32 of the column as text, modulo ``parts``; a null value is in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts, F.lit(0))


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case, every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def pattern_places(text: Column, pattern: Column | str) -> Column:
    """All leftmost, non-overlapping matches of a regular expression, one struct each:
    ``before`` (the text since the previous match), ``found`` and ``after`` (up to the next)."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    before, after = F.slice(gaps, F.lit(1), F.size(found)), F.slice(gaps, F.lit(2), F.size(found))
    return F.transform(F.arrays_zip(found.alias("m"), before.alias("g"), after.alias("n")),
                       lambda x: F.struct(x["g"].alias("before"), x["m"].alias("found"), x["n"].alias("after")))
