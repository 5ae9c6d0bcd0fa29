"""One account per reader and one spelling per name, across all tables that use them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.ranking import broadcast_if_small

MERGE_DUPLICATE_MEMBERS_SQL = """
SELECT member_id, CASE WHEN email IS NULL THEN member_id
                       ELSE min(member_id) OVER (PARTITION BY lower(email)) END AS kept_member_id
FROM members
"""


def kept_accounts(members: DataFrame) -> DataFrame:
    """(member_id, kept_member_id) of every account.

    Accounts whose emails are equal without regard to case are one reader's; the
    one with the smallest id is kept.  An account without an email stands alone.
    """
    shared = (members.filter(F.col("email").isNotNull()).groupBy(F.lower("email").alias("_email"))
              .agg(F.min("member_id").alias("_kept"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"))
    return (members.withColumn("_email", F.lower("email")).join(broadcast_if_small(shared), "_email", "left")
            .select("member_id", F.coalesce("_kept", "member_id").alias("kept_member_id")))


def under_kept_accounts(loans: DataFrame, kept: DataFrame) -> DataFrame:
    """``loans`` with each merged account's id replaced; unknown and null ids and repeated rows stay."""
    merged = broadcast_if_small(kept.filter("member_id <> kept_member_id"))
    return (loans.join(merged, "member_id", "left")
            .withColumn("member_id", F.coalesce("kept_member_id", "member_id")).select(*loans.columns))


STANDARDISE_SPELLINGS_SQL = """
WITH v AS (
  SELECT 'category' AS column_name, category AS value FROM books
  UNION ALL SELECT 'author', author FROM books
  UNION ALL SELECT 'publisher', publisher FROM books
  UNION ALL SELECT 'membership_type', membership_type FROM members),
c AS (SELECT column_name, value, trim(nfc_normalize(value), ' ') AS clean, count(*) AS n
      FROM v WHERE value IS NOT NULL GROUP BY column_name, value),
f AS (SELECT column_name, clean, lower(clean) AS folded, sum(n) AS n FROM c GROUP BY column_name, clean),
s AS (SELECT column_name, folded, clean AS standard_value FROM f
      QUALIFY row_number() OVER (PARTITION BY column_name, folded ORDER BY n DESC, clean) = 1)
SELECT c.column_name, c.value, s.standard_value
FROM c JOIN s ON s.column_name = c.column_name AND s.folded = lower(c.clean)
"""


@F.pandas_udf(T.StringType())
def composed(values: pd.Series) -> pd.Series:
    """Text with accents in composed form (Unicode NFC); Spark has no such function."""
    return values.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")


def standard_spellings(columns: dict[str, DataFrame]) -> DataFrame:
    """(column_name, value, standard_value) for each different non-null value of the named columns.

    Values that differ only in case, in spaces around them or in how accents are
    encoded are variants of one name.  The cleaned form that most rows have is
    the standard, of equally frequent ones the first by code point.  Rows are
    counted first, so the Python function sees each different value once.
    """
    counted = None
    for name, table in columns.items():
        part = (table.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("column_name"), "value", "n"))
        counted = part if counted is None else counted.unionByName(part)
    clean = counted.withColumn("clean", F.trim(composed("value"))).withColumn("folded", F.lower("clean"))
    forms = clean.groupBy("column_name", "folded", "clean").agg(F.sum("n").alias("n"))
    standard = forms.groupBy("column_name", "folded").agg(F.min(F.struct((-F.col("n")).alias("order"), "clean")).alias("first"))
    return clean.join(standard, ["column_name", "folded"]).select("column_name", "value", F.col("first.clean").alias("standard_value"))


def with_standard_spellings(table: DataFrame, spellings: DataFrame, *columns: str) -> DataFrame:
    """``table`` with the standard spelling in ``columns``; nulls and all other columns stay."""
    out = table
    for name in columns:
        changed = spellings.filter((F.col("column_name") == name) & (F.col("value") != F.col("standard_value"))).select(
            F.col("value").alias(name), F.col("standard_value").alias("_standard"))
        out = out.join(broadcast_if_small(changed), name, "left").withColumn(name, F.coalesce("_standard", name)).drop("_standard")
    return out.select(*table.columns)
