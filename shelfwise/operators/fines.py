"""Fine computation, reconciliation and reminder lists.

Fines are column expressions (no Python UDF), so they stay inside whole-stage
code generation and need no shuffle of their own.  Computed fines are
``decimal(12,2)``: a loan two thousand days late already exceeds the stored
``decimal(6,2)``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (
    FINE_RATE, as_date, computed_fine, days_late, distinct_keys, fine_for_days, month_text)
from shelfwise.functions.ranking import broadcast_if_small, hot_keys, join_hot_keys
from shelfwise.sources.schemas import WIDE_MONEY

CALCULATE_FINES_SQL = """
SELECT transaction_id,
       CAST(CASE WHEN due_date IS NULL THEN 0
                 ELSE greatest(date_diff('day', due_date,
                                         coalesce(return_date, DATE '2025-07-01')), 0) * 5.00
            END AS DECIMAL(12,2)) AS fine
FROM loans
"""


def calculate_fines(loans: DataFrame, as_of: dt.date | str | None = None,
                    rate: Decimal = FINE_RATE) -> DataFrame:
    """Each loan's fine at ``rate`` per day past due, to the return date or to
    ``as_of`` while out; status and the stored fine are ignored.  Read-only."""
    return loans.select("transaction_id",
                        computed_fine(F.col("due_date"), F.col("return_date"), as_date(as_of),
                                      rate).alias("fine"))


FINE_LOOKUP_SQL = """
WITH f AS (
  SELECT transaction_id,
         max(CASE WHEN due_date IS NULL THEN 0
                  ELSE greatest(date_diff('day', due_date, coalesce(return_date, DATE '2025-07-01')), 0) * 5.00 END) AS fine
  FROM loans GROUP BY transaction_id)
SELECT i.transaction_id, CAST(coalesce(f.fine, 0) AS DECIMAL(12,2)) AS fine
FROM (SELECT DISTINCT transaction_id FROM loan_status_updates) i LEFT JOIN f ON f.transaction_id = i.transaction_id
"""


def key_ranges(keys: DataFrame, key: str, most: int = 16) -> list[tuple[int, int]]:
    """At most ``most`` ranges that together hold all keys, leaving out the widest parts without any."""
    keys = keys.filter(F.col(key).isNotNull())
    low, high = keys.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    part = F.floor((F.col(key) - low).cast("decimal(20,0)") * most / (high - low + 1))
    rows = keys.groupBy(part.alias("part")).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    return sorted((r.low, r.high) for r in rows)


def fine_lookup(loans: DataFrame, ids: DataFrame, as_of: dt.date | str | None = None,
                rate: Decimal = FINE_RATE) -> DataFrame:
    """The fine due for each different transaction_id of ``ids``; 0.00 for ids without a loan.

    The ranges of the given ids go into the scan as plain comparisons, so files
    and row groups whose ids lie outside them are never read.  Where an id has
    several loans rows, the largest fine counts.  Read-only.
    """
    ids = broadcast_if_small(distinct_keys(ids, "transaction_id"))
    inside = reduce(lambda a, b: a | b, [F.col("transaction_id").between(*r) for r in key_ranges(ids, "transaction_id")], F.lit(False))
    fines = (calculate_fines(loans.filter(inside).join(ids, "transaction_id", "left_semi"), as_of, rate)
             .groupBy("transaction_id").agg(F.max("fine").alias("fine")))
    return ids.join(fines, "transaction_id", "left").select("transaction_id", F.coalesce("fine", F.lit(0).cast(WIDE_MONEY)).alias("fine"))


RECOMPUTE_FINES_SQL = """
SELECT transaction_id, member_id, book_id, issue_date, due_date, return_date,
       CAST(CASE WHEN return_date > due_date
                 THEN date_diff('day', due_date, return_date) * 5.00
                 ELSE fine_amount END AS DECIMAL(12,2)) AS fine_amount,
       status
FROM loans
"""


def recompute_fines(loans: DataFrame, rate: Decimal = FINE_RATE) -> DataFrame:
    """Overwrite the stored fine of every loan returned late with ``rate`` per day
    late; every other row keeps its stored fine.  Idempotent."""
    late = (F.col("due_date").isNotNull() & F.col("return_date").isNotNull()
            & (F.col("return_date") > F.col("due_date")))
    fine = F.when(late, fine_for_days(F.datediff("return_date", "due_date"), rate)) \
        .otherwise(F.col("fine_amount").cast(WIDE_MONEY))
    return loans.withColumn("fine_amount", fine)


FINE_RECONCILIATION_SQL = """
SELECT DISTINCT transaction_id, fine_amount AS stored_fine, expected_fine FROM (
  SELECT transaction_id, fine_amount,
         CAST(CASE WHEN return_date > due_date
                   THEN date_diff('day', due_date, return_date) * 5.00 ELSE 0 END
              AS DECIMAL(12,2)) AS expected_fine
  FROM loans WHERE return_date IS NOT NULL AND due_date IS NOT NULL)
WHERE fine_amount IS NULL OR fine_amount <> expected_fine
"""


def fine_reconciliation(loans: DataFrame, rate: Decimal = FINE_RATE) -> DataFrame:
    """Returned loans whose stored fine is NULL or differs from ``rate`` per day late."""
    closed = loans.filter(F.col("return_date").isNotNull() & F.col("due_date").isNotNull())
    checked = closed.select(
        "transaction_id", F.col("fine_amount").alias("stored_fine"),
        fine_for_days(days_late(F.col("due_date"), F.col("return_date")), rate)
        .alias("expected_fine"))
    return (checked.filter(F.col("stored_fine").isNull()
                           | (F.col("stored_fine") != F.col("expected_fine")))
            .distinct())


OVERDUE_NOTICES_SQL = """
SELECT DISTINCT l.transaction_id, l.member_id, m.email, l.book_id, b.title, l.due_date,
       CAST(date_diff('day', l.due_date, DATE '2025-07-01') AS INTEGER) AS days_overdue,
       CAST(date_diff('day', l.due_date, DATE '2025-07-01') * 5.00 AS DECIMAL(12,2)) AS fine
FROM loans l LEFT JOIN members m ON l.member_id = m.member_id
LEFT JOIN books b ON l.book_id = b.book_id
WHERE l.return_date IS NULL AND l.due_date IS NOT NULL AND l.due_date < DATE '2025-07-01'
"""


def overdue_notices(loans: DataFrame, members: DataFrame, books: DataFrame,
                    as_of: dt.date | str | None = None, rate: Decimal = FINE_RATE) -> DataFrame:
    """Reminders for loans still out past their due date, whatever their status,
    with the member's email and the fine owed on ``as_of``."""
    today = F.lit(as_date(as_of))
    out = loans.filter(F.col("return_date").isNull() & F.col("due_date").isNotNull()
                       & (F.col("due_date") < today))
    days = F.datediff(today, F.col("due_date"))
    return (out.select("transaction_id", "member_id", "book_id", "due_date")
            .join(members.select("member_id", "email"), "member_id", "left")
            .join(books.select("book_id", "title"), "book_id", "left")
            .select("transaction_id", "member_id", "email", "book_id", "title", "due_date",
                    days.cast("int").alias("days_overdue"),
                    fine_for_days(days, rate).alias("fine"))
            .distinct())


MEMBER_FINE_STATEMENT_SQL = """
SELECT l.member_id, count(*) AS loan_count,
       count(*) FILTER (WHERE l.return_date IS NULL) AS open_loans,
       CAST(coalesce(sum(l.fine_amount), 0) AS DECIMAL(16,2)) AS stored_fine_total,
       CAST(sum(CASE WHEN l.due_date IS NULL THEN 0
                     ELSE greatest(date_diff('day', l.due_date,
                                             coalesce(l.return_date, DATE '2025-07-01')), 0) * 5.00
                END) AS DECIMAL(22,2)) AS computed_fine_total
FROM loans l JOIN members m ON l.member_id = m.member_id
GROUP BY l.member_id
"""


def member_fine_statement(members: DataFrame, loans: DataFrame,
                          as_of: dt.date | str | None = None,
                          rate: Decimal = FINE_RATE) -> DataFrame:
    """Per member with loans: loan and open-loan counts, stored and computed fine totals.

    Aggregated per member_id first; the join to members is a semi join on
    distinct ids.
    """
    fine = computed_fine(F.col("due_date"), F.col("return_date"), as_date(as_of), rate)
    stats = (loans.filter(F.col("member_id").isNotNull())
             .groupBy("member_id")
             .agg(F.count(F.lit(1)).alias("loan_count"),
                  F.count(F.when(F.col("return_date").isNull(), 1)).alias("open_loans"),
                  F.coalesce(F.sum("fine_amount"), F.lit(0).cast("decimal(16,2)"))
                  .alias("stored_fine_total"),
                  F.sum(fine).alias("computed_fine_total")))
    return stats.join(members.select("member_id"), "member_id", "left_semi")


FINE_TREND_BY_TYPE_SQL = """
WITH f AS (
  SELECT m.membership_type, strftime(l.return_date, '%Y-%m') AS month,
         sum(l.fine_amount) AS monthly_fine
  FROM loans l JOIN members m ON l.member_id = m.member_id
  WHERE l.fine_amount > 0 AND l.return_date IS NOT NULL
  GROUP BY 1, 2)
SELECT membership_type, month, CAST(monthly_fine AS DECIMAL(16,2)) AS monthly_fine,
       CAST(sum(monthly_fine) OVER (PARTITION BY membership_type ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(26,2)) AS running_total
FROM f
"""


def fine_trend_by_type(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Stored fines per (membership type, month of return) with a running total per type.

    An institutional account's many loans are spread over all tasks when types are
    looked up, and summed per type and month before the next shuffle.
    """
    fined = (loans.filter((F.col("fine_amount") > 0) & F.col("return_date").isNotNull()
                          & F.col("member_id").isNotNull())
             .select("member_id", "return_date", "fine_amount"))
    monthly = (join_hot_keys(fined, members.select("member_id", "membership_type"), "member_id", hot_keys(loans, "member_id"))
               .groupBy("membership_type", month_text(F.col("return_date")).alias("month"))
               .agg(F.sum("fine_amount").cast("decimal(16,2)").alias("monthly_fine")))
    w = (Window.partitionBy("membership_type").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_total",
                              F.sum("monthly_fine").over(w).cast("decimal(26,2)"))
