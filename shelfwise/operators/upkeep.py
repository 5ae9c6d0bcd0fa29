"""Bulk upkeep of the base tables: eras, archiving, status merges, clean loads.

Plain Parquet tables have no UPDATE, DELETE or MERGE, so every change is a pure
function from the old tables to the new ones; the jobs in ``shelfwise.plans``
write the results to a fresh location and never over an input.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (
    ERA_HI, ERA_LO, FINE_RATE, OVERDUE, PENDING, RETENTION_YEARS, RETURNED, as_date, distinct_keys, era, fine_for_days,
    returned_late, utc_day)
from shelfwise.operators.feed import updates
from shelfwise.operators.stock import is_return
from shelfwise.sources.schemas import WIDE_MONEY

CLASSIFY_ERAS_SQL = """
SELECT book_id, title, author, publisher, publication_year, isbn,
       CASE WHEN year(publication_year) < 2000 THEN 'Classic'
            WHEN year(publication_year) BETWEEN 2000 AND 2010 THEN 'Standard'
            ELSE 'Modern' END AS category,
       total_copies, available_copies, price
FROM books
"""


def classify_eras(books: DataFrame, lo: int = ERA_LO, hi: int = ERA_HI) -> DataFrame:
    """Overwrite every book's category with its era: Classic before ``lo``,
    Standard from ``lo`` to ``hi`` inclusive, Modern otherwise (NULL year too)."""
    return books.withColumn("category", era(F.col("publication_year"), lo, hi))


def archive_cutoff(as_of: dt.date | str | None, years: int = RETENTION_YEARS) -> F.Column:
    """``as_of`` minus whole calendar years (29 February becomes 28 February)."""
    return F.add_months(F.lit(as_date(as_of)), -12 * years)


def archivable(as_of: dt.date | str | None, years: int = RETENTION_YEARS) -> F.Column:
    """True exactly for rows to move; never NULL, so its negation keeps the rest."""
    return F.coalesce((F.col("status") == RETURNED)
                      & (F.col("return_date") < archive_cutoff(as_of, years)), F.lit(False))


ARCHIVE_LOANS_SQL = """
SELECT * FROM loan_archive
UNION ALL
SELECT * FROM loans
WHERE status = 'Returned' AND return_date < DATE '2023-07-01'
"""


def archive_loans(loans: DataFrame, archive: DataFrame, as_of: dt.date | str | None = None,
                  years: int = RETENTION_YEARS) -> tuple[DataFrame, DataFrame]:
    """Split off returned loans older than the cutoff.

    Returns ``(live, new_archive)``: the live table without the moved rows,
    and the old archive (repeats kept) plus every moved row.  Both use one
    predicate that is never NULL, so live + moved is exactly the input.
    """
    move = archivable(as_of, years)
    live = loans.filter(~move)
    moved = loans.filter(move)
    return live, archive.unionByName(moved.select(*archive.columns))


MERGE_STATUS_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM loan_status_updates WHERE new_status IS NOT NULL),
last AS (SELECT transaction_id, new_status, book_id AS new_book FROM (
           SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY update_seq DESC) AS rn
           FROM u) WHERE rn = 1)
SELECT l.transaction_id, l.member_id, coalesce(last.new_book, l.book_id) AS book_id,
       l.issue_date, l.due_date, l.return_date, l.fine_amount,
       coalesce(last.new_status, l.status) AS status
FROM loans l LEFT JOIN last ON last.transaction_id = l.transaction_id
"""


def latest_status_updates(feed: DataFrame) -> DataFrame:
    """Per transaction_id, the update with the highest update_seq among those
    with a non-null new status: (transaction_id, new_status, new_book_id)."""
    latest = (updates(feed).filter(F.col("new_status").isNotNull())
              .groupBy("transaction_id")
              .agg(F.max(F.struct("update_seq", "new_status", "book_id")).alias("_u")))
    return latest.select("transaction_id", F.col("_u.new_status").alias("new_status"),
                         F.col("_u.book_id").alias("new_book_id"))


def merge_status_updates(loans: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the status feed into the loans by transaction_id.

    Returns ``(merged_loans, rejects)``.  Every loans row of an updated id
    takes the latest update's new status and, when non-null, its book_id;
    other columns and rows are untouched and repeats are kept.  Updates whose
    transaction_id is not in loans are the rejects.  Re-running with the same
    feed on the result changes nothing.
    """
    latest = latest_status_updates(feed)
    merged = (loans.join(latest, "transaction_id", "left")
              .withColumn("status", F.coalesce("new_status", "status"))
              .withColumn("book_id", F.coalesce("new_book_id", "book_id"))
              .select(*loans.columns))
    rejects = updates(feed).join(distinct_keys(loans, "transaction_id"), "transaction_id",
                                 "left_anti")
    return merged, rejects


NIGHTLY_UPKEEP_SQL = """
WITH d AS (SELECT DISTINCT * FROM loans),
one AS (SELECT * FROM d WHERE transaction_id IN
          (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)),
u AS (SELECT DISTINCT * FROM loan_status_updates),
last AS (SELECT * FROM u WHERE new_status IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY update_seq DESC) = 1),
back AS (SELECT * FROM u WHERE old_status <> 'Returned' AND new_status = 'Returned'
         QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY update_seq DESC) = 1),
m AS (SELECT one.transaction_id, one.member_id, coalesce(last.book_id, one.book_id) AS book_id,
             one.issue_date, one.due_date, one.fine_amount, coalesce(last.new_status, one.status) AS status,
             CASE WHEN coalesce(last.new_status, one.status) = 'Returned'
                  THEN coalesce(one.return_date, CAST(back.changed_at AS DATE)) ELSE one.return_date END AS return_date
      FROM one LEFT JOIN last USING (transaction_id) LEFT JOIN back USING (transaction_id))
SELECT transaction_id, member_id, book_id, issue_date, due_date, return_date,
       CAST(CASE WHEN return_date > due_date THEN 5.00 * date_diff('day', due_date, return_date)
                 ELSE fine_amount END AS DECIMAL(12,2)) AS fine_amount,
       status, coalesce(status = 'Returned' AND return_date < DATE '2023-07-01', false) AS archived
FROM m
"""


def nightly_changes(loans: DataFrame, feed: DataFrame, as_of: dt.date | str | None = None,
                    rate: Decimal = FINE_RATE, years: int = RETENTION_YEARS) -> DataFrame:
    """Every different loans row after a night's changes, with ``archived`` and ``conflicting``.

    Rows of an id with several versions are ``conflicting`` and stay as they are.
    The others take the status and book of their latest update; a returned loan
    without a date gets the UTC day of its latest return; late returns are
    charged; loans returned long ago are ``archived``.  The feed is read once for
    both kinds of update, and all steps after the first share one shuffle by id.
    """
    news = (updates(feed).groupBy("transaction_id").agg(
        F.max(F.when(F.col("new_status").isNotNull(), F.struct("update_seq", "new_status", "book_id"))).alias("_last"),
        F.max(F.when(is_return(), F.struct("update_seq", "changed_at"))).alias("_back")))
    versions = F.count(F.lit(1)).over(Window.partitionBy("transaction_id"))
    single = ~F.col("conflicting")
    changed = (loans.distinct().withColumn("conflicting", versions > 1).join(news, "transaction_id", "left")
               .withColumn("_last", F.when(single, F.col("_last"))).withColumn("_back", F.when(single, F.col("_back")))
               .withColumn("status", F.coalesce("_last.new_status", "status"))
               .withColumn("book_id", F.coalesce("_last.book_id", "book_id"))
               .withColumn("return_date", F.when(F.col("status") == RETURNED, F.coalesce("return_date", utc_day(F.col("_back.changed_at"))))
                           .otherwise(F.col("return_date"))))
    late = single & returned_late(F.col("due_date"), F.col("return_date"))
    fine = F.when(late, fine_for_days(F.datediff("return_date", "due_date"), rate)).otherwise(F.col("fine_amount").cast(WIDE_MONEY))
    return changed.withColumn("fine_amount", fine).select(
        *loans.columns, (single & archivable(as_of, years)).alias("archived"), "conflicting")


MARK_OVERDUE_LOANS_SQL = """
SELECT transaction_id, member_id, book_id, issue_date, due_date, return_date, fine_amount,
       CASE WHEN status = 'Pending' AND return_date IS NULL AND due_date < DATE '2025-07-01'
            THEN 'Overdue' ELSE status END AS status
FROM loans
"""


def mark_overdue_loans(loans: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Pending loans that are still out past their due date become Overdue; all else stays."""
    late = (F.col("status") == PENDING) & F.col("return_date").isNull() & (F.col("due_date") < F.lit(as_date(as_of)))
    return loans.withColumn("status", F.when(late, OVERDUE).otherwise(F.col("status")))
