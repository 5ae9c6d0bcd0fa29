"""Reports over the live loan table and the archive together.

Live and archived loans are combined with ``unionByName`` of the few columns a
report needs, and aggregated before any join to a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import distinct_keys

LOAN_COLUMNS = ["transaction_id", "member_id", "book_id", "issue_date", "due_date",
                "return_date", "fine_amount", "status"]


def _both(loans: DataFrame, archive: DataFrame, *cols: str) -> DataFrame:
    return (loans.select(*cols, F.lit(False).alias("archived"))
            .unionByName(archive.select(*cols, F.lit(True).alias("archived"))))


MEMBER_LIFETIME_STATS_SQL = """
WITH a AS (
  SELECT member_id, fine_amount, issue_date, false AS archived FROM loans
  UNION ALL SELECT member_id, fine_amount, issue_date, true FROM loan_archive)
SELECT m.member_id,
       count(*) FILTER (WHERE a.member_id IS NOT NULL AND NOT a.archived) AS live_loans,
       count(*) FILTER (WHERE a.member_id IS NOT NULL AND a.archived) AS archived_loans,
       CAST(coalesce(sum(a.fine_amount), 0) AS DECIMAL(16,2)) AS total_fine,
       min(a.issue_date) AS first_issue_date, max(a.issue_date) AS last_issue_date
FROM members m LEFT JOIN a ON a.member_id = m.member_id
GROUP BY m.member_id
"""


def member_lifetime_stats(members: DataFrame, loans: DataFrame, archive: DataFrame) -> DataFrame:
    """Per member: live and archived loans, total stored fines, first and last issue."""
    stats = (_both(loans, archive, "member_id", "fine_amount", "issue_date")
             .filter(F.col("member_id").isNotNull())
             .groupBy("member_id")
             .agg(F.count(F.when(~F.col("archived"), 1)).alias("live_loans"),
                  F.count(F.when(F.col("archived"), 1)).alias("archived_loans"),
                  F.sum("fine_amount").alias("total_fine"),
                  F.min("issue_date").alias("first_issue_date"),
                  F.max("issue_date").alias("last_issue_date")))
    zero = F.lit(0).cast("long")
    return (members.select("member_id").join(stats, "member_id", "left")
            .select("member_id",
                    F.coalesce("live_loans", zero).alias("live_loans"),
                    F.coalesce("archived_loans", zero).alias("archived_loans"),
                    F.coalesce("total_fine", F.lit(0).cast("decimal(16,2)")).alias("total_fine"),
                    "first_issue_date", "last_issue_date"))


BOOK_LIFETIME_POPULARITY_SQL = """
WITH a AS (
  SELECT book_id, false AS archived FROM loans
  UNION ALL SELECT book_id, true FROM loan_archive)
SELECT b.book_id, b.title,
       count(*) FILTER (WHERE a.book_id IS NOT NULL AND NOT a.archived) AS live_loans,
       count(*) FILTER (WHERE a.book_id IS NOT NULL AND a.archived) AS archived_loans,
       count(a.book_id) AS total_loans
FROM books b LEFT JOIN a ON a.book_id = b.book_id
GROUP BY b.book_id, b.title
"""


def book_lifetime_popularity(books: DataFrame, loans: DataFrame, archive: DataFrame) -> DataFrame:
    """Per book: live, archived and total loans."""
    counts = (_both(loans, archive, "book_id").filter(F.col("book_id").isNotNull())
              .groupBy("book_id")
              .agg(F.count(F.when(~F.col("archived"), 1)).alias("live_loans"),
                   F.count(F.when(F.col("archived"), 1)).alias("archived_loans")))
    zero = F.lit(0).cast("long")
    return (books.select("book_id", "title").join(counts, "book_id", "left")
            .select("book_id", "title",
                    F.coalesce("live_loans", zero).alias("live_loans"),
                    F.coalesce("archived_loans", zero).alias("archived_loans"))
            .withColumn("total_loans", F.col("live_loans") + F.col("archived_loans")))


LOAN_HISTORY_SQL = """
SELECT DISTINCT * FROM (
  SELECT *, false AS archived FROM loans
  UNION ALL SELECT *, true AS archived FROM loan_archive)
"""


def loan_history(loans: DataFrame, archive: DataFrame) -> DataFrame:
    """All live and archived loans marked by origin, exact repeats removed."""
    return _both(loans, archive, *LOAN_COLUMNS).distinct()


YEARLY_CIRCULATION_SQL = """
WITH a AS (SELECT book_id, issue_date FROM loans UNION ALL
           SELECT book_id, issue_date FROM loan_archive)
SELECT CAST(year(a.issue_date) AS INTEGER) AS year, b.category, count(*) AS loan_count
FROM a JOIN books b ON a.book_id = b.book_id
WHERE a.issue_date IS NOT NULL
GROUP BY 1, 2
"""


def yearly_circulation(books: DataFrame, loans: DataFrame, archive: DataFrame) -> DataFrame:
    """Loans per year of issue and category, live and archived together.

    Counted per (year, book) first, so the join to books sees one row per
    book-year and the hot book is collapsed before the shuffle.
    """
    per_book = (_both(loans, archive, "book_id", "issue_date")
                .filter(F.col("issue_date").isNotNull() & F.col("book_id").isNotNull())
                .groupBy(F.year("issue_date").alias("year"), "book_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_book.join(books.select("book_id", "category"), "book_id")
            .groupBy("year", "category").agg(F.sum("_n").cast("long").alias("loan_count")))


MEMBERS_WITHOUT_LOANS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, m.membership_date FROM members m
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.member_id = m.member_id)
  AND NOT EXISTS (SELECT 1 FROM loan_archive a WHERE a.member_id = m.member_id)
"""


def members_without_loans(members: DataFrame, loans: DataFrame, archive: DataFrame) -> DataFrame:
    """Members with no loan in the live table or the archive."""
    borrowers = distinct_keys(_both(loans, archive, "member_id"), "member_id")
    return (members.join(borrowers, "member_id", "left_anti")
            .select("member_id", "first_name", "last_name", "membership_date"))


TOP_BOOKS_PER_YEAR_SQL = """
WITH c AS (
  SELECT CAST(year(l.issue_date) AS INTEGER) AS year, l.book_id, b.title, count(*) AS borrow_count
  FROM loans l JOIN books b ON l.book_id = b.book_id
  WHERE l.issue_date IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY borrow_count DESC, book_id)
                     AS INTEGER) AS rank FROM c)
SELECT year, rank, book_id, title, borrow_count FROM r WHERE rank <= 3
"""


def top_books_per_year(books: DataFrame, loans: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most borrowed books of each issue year (ties by book_id).

    ``row_number() <= n`` lets Spark keep only each map task's local top ``n``
    per year before the shuffle, so a year's window never holds more than
    ``n`` rows per map task.
    """
    from pyspark.sql import Window

    counts = (loans.filter(F.col("issue_date").isNotNull() & F.col("book_id").isNotNull())
              .groupBy(F.year("issue_date").alias("year"), "book_id")
              .agg(F.count(F.lit(1)).alias("borrow_count"))
              .join(books.select("book_id", "title"), "book_id"))
    w = Window.partitionBy("year").orderBy(F.col("borrow_count").desc(), F.col("book_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("year", F.col("rank").cast("int").alias("rank"), "book_id", "title",
                    "borrow_count"))
