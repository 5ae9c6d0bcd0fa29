"""Planning reports for desk staff and acquisitions.

* ``overdue_by_membership_type``: the overdue backlog per membership type.
* ``member_category_affinity``: each member's borrowing profile by category.
* ``book_turnover``: how hard each copy of a book works over the last year.
* ``overdue_aging``: open overdue loans and fines owed by how long they are overdue.
* ``desk_activity_by_hour``: desk issues and returns per hour of the day.
* ``member_retention``: how many members still borrow one and two years after joining.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import FINE_RATE, as_date, distinct_keys, fine_for_days
from shelfwise.operators.reports import member_category_loans

OVERDUE_BY_MEMBERSHIP_TYPE_SQL = """
SELECT m.membership_type, count(*) AS overdue_loans,
       count(DISTINCT l.member_id) AS members_overdue,
       CAST(sum(date_diff('day', l.due_date, DATE '2025-07-01') * 5.00) AS DECIMAL(22,2))
         AS fines_owed
FROM loans l JOIN members m ON l.member_id = m.member_id
WHERE l.return_date IS NULL AND l.due_date < DATE '2025-07-01'
GROUP BY m.membership_type
"""


def overdue_by_membership_type(members: DataFrame, loans: DataFrame,
                               as_of: dt.date | str | None = None,
                               rate: Decimal = FINE_RATE) -> DataFrame:
    """Per membership type (exact, NULL a group): loans of known members still
    out past their due date on ``as_of``, the members holding them, and the
    fines owed that day.  Summed per member first, so an institutional
    account reaches the join to members as one row."""
    today = F.lit(as_date(as_of))
    per_member = (loans.filter(F.col("return_date").isNull() & (F.col("due_date") < today)
                               & F.col("member_id").isNotNull())
                  .groupBy("member_id")
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.sum(fine_for_days(F.datediff(today, F.col("due_date")), rate)).alias("_f")))
    return (per_member.join(members.select("member_id", "membership_type"), "member_id")
            .groupBy("membership_type")
            .agg(F.sum("_n").cast("long").alias("overdue_loans"),
                 F.count(F.lit(1)).alias("members_overdue"),
                 F.sum("_f").cast("decimal(22,2)").alias("fines_owed")))


MEMBER_CATEGORY_AFFINITY_SQL = """
WITH c AS (
  SELECT l.member_id, b.category, count(*) AS loans
  FROM loans l JOIN books b ON l.book_id = b.book_id
  JOIN members m ON m.member_id = l.member_id
  GROUP BY 1, 2)
SELECT member_id, category, loans,
       loans / sum(loans) OVER (PARTITION BY member_id) AS share
FROM c
"""


def member_category_affinity(members: DataFrame, books: DataFrame, loans: DataFrame) -> DataFrame:
    """Per known member and category of their known books (NULL a category):
    loans, and their share of the member's loans of known books.

    A member's total is a window over their categories, not over their loans,
    and members are looked up last, when each has only these few rows."""
    total = F.sum("loans").over(Window.partitionBy("member_id"))
    return (member_category_loans(books, loans).withColumn("_total", total).join(distinct_keys(members, "member_id"), "member_id", "left_semi")
            .select("member_id", "category", "loans",
                    (F.col("loans") / F.col("_total")).cast("double").alias("share")))


BOOK_TURNOVER_SQL = """
WITH r AS (
  SELECT book_id, count(*) AS n FROM loans
  WHERE issue_date > DATE '2024-07-01' AND issue_date <= DATE '2025-07-01'
  GROUP BY book_id)
SELECT b.book_id, b.title, b.total_copies, coalesce(r.n, 0) AS loans_last_year,
       CASE WHEN b.total_copies > 0 THEN coalesce(r.n, 0) / b.total_copies END AS loans_per_copy
FROM books b LEFT JOIN r ON r.book_id = b.book_id
"""


def book_turnover(books: DataFrame, loans: DataFrame, as_of: dt.date | str | None = None,
                  days: int = 365) -> DataFrame:
    """Per book: loans issued in the ``days`` before ``as_of`` (exclusive of the
    first day, inclusive of ``as_of``) and loans per copy owned (NULL when no
    copies are recorded).  Low values flag copies to withdraw, high values
    titles to buy again."""
    today = as_date(as_of)
    start = today - dt.timedelta(days=days)
    recent = (loans.filter((F.col("issue_date") > F.lit(start)) & (F.col("issue_date") <= F.lit(today))
                           & F.col("book_id").isNotNull())
              .groupBy("book_id").agg(F.count(F.lit(1)).alias("_n")))
    n = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    return (books.select("book_id", "title", "total_copies").join(recent, "book_id", "left")
            .select("book_id", "title", "total_copies", n.alias("loans_last_year"),
                    F.when(F.col("total_copies") > 0, n / F.col("total_copies"))
                    .cast("double").alias("loans_per_copy")))


# Age bands of open overdue loans, in days past due: lower bound, label.
AGE_BANDS = [(1, "1-30"), (31, "31-90"), (91, "91-365"), (366, "over 365")]

OVERDUE_AGING_SQL = """
WITH o AS (
  SELECT date_diff('day', due_date, DATE '2025-07-01') AS days
  FROM loans WHERE return_date IS NULL AND due_date < DATE '2025-07-01')
SELECT CASE WHEN days <= 30 THEN '1-30' WHEN days <= 90 THEN '31-90'
            WHEN days <= 365 THEN '91-365' ELSE 'over 365' END AS age_band,
       count(*) AS open_loans,
       CAST(sum(days * 5.00) AS DECIMAL(22,2)) AS fines_owed
FROM o GROUP BY 1
"""


def overdue_aging(loans: DataFrame, as_of: dt.date | str | None = None,
                  rate: Decimal = FINE_RATE) -> DataFrame:
    """Open loans past due on ``as_of``, whatever their status, per age band
    of days overdue (1-30, 31-90, 91-365, over 365), with the fines owed."""
    today = F.lit(as_date(as_of))
    days = F.datediff(today, F.col("due_date"))
    band = None
    for (_, label), (next_lo, _) in zip(AGE_BANDS, AGE_BANDS[1:]):
        cond = days < next_lo
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    band = band.otherwise(F.lit(AGE_BANDS[-1][1]))
    return (loans.filter(F.col("return_date").isNull() & (F.col("due_date") < today))
            .groupBy(band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("open_loans"),
                 F.sum(fine_for_days(days, rate)).cast("decimal(22,2)").alias("fines_owed")))


DESK_ACTIVITY_BY_HOUR_SQL = """
SELECT CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour, kind, count(*) AS events
FROM (SELECT DISTINCT * FROM stock_events)
WHERE kind IN ('issue', 'return')
GROUP BY 1, 2
"""


def desk_activity_by_hour(events: DataFrame) -> DataFrame:
    """Desk issues and returns per UTC hour of the day, each event counted once,
    to plan desk staffing."""
    hour = F.floor(F.pmod(F.unix_micros("event_time"), F.lit(86_400_000_000)) / 3_600_000_000)
    return (events.dropDuplicates(["seq"]).filter(F.col("kind").isin("issue", "return"))
            .groupBy(hour.cast("int").alias("hour"), "kind")
            .agg(F.count(F.lit(1)).alias("events")))


MEMBER_RETENTION_SQL = """
WITH y AS (
  SELECT DISTINCT member_id, year(issue_date) AS y FROM (
    SELECT member_id, issue_date FROM loans UNION ALL
    SELECT member_id, issue_date FROM loan_archive)
  WHERE member_id IS NOT NULL AND issue_date IS NOT NULL),
c AS (SELECT member_id, year(membership_date) AS cohort FROM members
      WHERE membership_date IS NOT NULL)
SELECT CAST(c.cohort AS INTEGER) AS cohort_year, count(DISTINCT c.member_id) AS members,
       count(DISTINCT CASE WHEN y.y = c.cohort + 1 THEN c.member_id END) AS active_year_1,
       count(DISTINCT CASE WHEN y.y = c.cohort + 2 THEN c.member_id END) AS active_year_2,
       count(DISTINCT CASE WHEN y.y = c.cohort + 1 THEN c.member_id END)
         / count(DISTINCT c.member_id) AS retention_year_1,
       count(DISTINCT CASE WHEN y.y = c.cohort + 2 THEN c.member_id END)
         / count(DISTINCT c.member_id) AS retention_year_2
FROM c LEFT JOIN y ON y.member_id = c.member_id
GROUP BY c.cohort
"""


def member_retention(members: DataFrame, loans: DataFrame, archive: DataFrame) -> DataFrame:
    """Per year of joining: the members who joined, how many borrowed (live or
    archived loans) in the first and second calendar year after, and those
    shares.  Borrowing years are deduplicated per member before the join, so
    an account with thousands of loans adds one row per year."""
    years = (loans.select("member_id", "issue_date")
             .unionByName(archive.select("member_id", "issue_date"))
             .filter(F.col("member_id").isNotNull() & F.col("issue_date").isNotNull())
             .select("member_id", F.year("issue_date").alias("_y")).distinct())
    cohort = (members.filter(F.col("membership_date").isNotNull())
              .select("member_id", F.year("membership_date").alias("cohort_year")))
    flags = (years.join(cohort, "member_id")
             .groupBy("member_id")
             .agg(F.max((F.col("_y") == F.col("cohort_year") + 1).cast("int")).alias("_a1"),
                  F.max((F.col("_y") == F.col("cohort_year") + 2).cast("int")).alias("_a2")))
    per = cohort.join(flags, "member_id", "left")
    out = (per.groupBy("cohort_year")
           .agg(F.count(F.lit(1)).alias("members"),
                F.coalesce(F.sum("_a1"), F.lit(0)).cast("long").alias("active_year_1"),
                F.coalesce(F.sum("_a2"), F.lit(0)).cast("long").alias("active_year_2")))
    return out.select("cohort_year", "members", "active_year_1", "active_year_2",
                      (F.col("active_year_1") / F.col("members")).alias("retention_year_1"),
                      (F.col("active_year_2") / F.col("members")).alias("retention_year_2"))
