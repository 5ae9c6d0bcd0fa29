"""Approximate distinct counts with mergeable sketches.

An exact distinct count needs a shuffle of every (key, member) pair.  A
HyperLogLog sketch per group combines map-side, so a hot book costs one sketch
instead of a tenth of the table moving through one task.  Sketches are
mergeable, so per-book sketches roll up into per-category estimates after a
join that sees one row per book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog precision: 2**12 registers give about 1.6% relative standard
# error, so well over 95% of estimates land within 10% of the exact count.
LG_CONFIG_K = 12

APPROX_DISTINCT_BORROWERS_PER_BOOK_SQL = """
SELECT book_id, count(DISTINCT member_id) AS borrowers_estimate FROM loans
WHERE book_id IS NOT NULL AND member_id IS NOT NULL GROUP BY book_id
"""


def book_borrower_sketches(loans: DataFrame) -> DataFrame:
    """(book_id, sketch): an HLL sketch of the distinct borrowers of each book."""
    return (loans.filter(F.col("book_id").isNotNull() & F.col("member_id").isNotNull())
            .groupBy("book_id")
            .agg(F.hll_sketch_agg("member_id", LG_CONFIG_K).alias("sketch")))


def approx_distinct_borrowers_per_book(loans: DataFrame) -> DataFrame:
    """Estimated distinct borrowers of every borrowed book."""
    return book_borrower_sketches(loans).select(
        "book_id", F.hll_sketch_estimate("sketch").alias("borrowers_estimate"))


APPROX_DISTINCT_BORROWERS_PER_CATEGORY_SQL = """
SELECT b.category, count(DISTINCT l.member_id) AS borrowers_estimate
FROM loans l JOIN books b ON l.book_id = b.book_id
WHERE l.member_id IS NOT NULL GROUP BY b.category
"""


def approx_distinct_borrowers_per_category(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Estimated distinct borrowers per category (NULL a group): per-book
    sketches, joined to books, unioned per category."""
    return (book_borrower_sketches(loans)
            .join(books.select("book_id", "category"), "book_id")
            .groupBy("category")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("borrowers_estimate")))
