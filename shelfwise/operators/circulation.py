"""Per-category circulation: monthly trends and loan durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import month_text
from shelfwise.functions.ranking import hot_keys, join_hot_keys

CATEGORY_MONTHLY_TREND_SQL = """
WITH c AS (
  SELECT b.category, strftime(l.issue_date, '%Y-%m') AS month, count(*) AS loan_count
  FROM loans l JOIN books b ON l.book_id = b.book_id
  WHERE l.issue_date IS NOT NULL GROUP BY 1, 2)
SELECT c.category, c.month, c.loan_count, coalesce(p.loan_count, 0) AS previous_count
FROM c LEFT JOIN c p ON p.category IS NOT DISTINCT FROM c.category
  AND p.month = strftime(CAST(strptime(c.month || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


def loans_by_month_and_days(books: DataFrame, loans: DataFrame) -> DataFrame:
    """(category, month, days, n): loans of known books by category, first day of the
    issue month and days out (NULL while out or when returned before the issue).

    Loans of hot books are spread over all tasks when categories are looked up.
    Months and days are bounded by the calendar, so the counts stay few."""
    issued = loans.filter(F.col("issue_date").isNotNull() & F.col("book_id").isNotNull()).select(
        "book_id", F.trunc("issue_date", "month").alias("month"),
        F.when(F.col("return_date") >= F.col("issue_date"), F.datediff("return_date", "issue_date")).alias("days"))
    return (join_hot_keys(issued, books.select("book_id", "category"), "book_id", hot_keys(loans, "book_id"))
            .groupBy("category", "month", "days").agg(F.count(F.lit(1)).alias("n")))


def category_monthly_trend(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans per (category, issue month) with the count of the calendar month before.

    The previous month comes from a window over the (category, month) table, one
    row per month, and counts only when it is exactly the preceding calendar month.
    """
    monthly = (loans_by_month_and_days(books, loans)
               .groupBy("category", F.col("month").alias("_m")).agg(F.sum("n").alias("loan_count")))
    w = Window.partitionBy("category").orderBy("_m")
    prev_m, prev_n = F.lag("_m").over(w), F.lag("loan_count").over(w)
    return monthly.select(
        "category", month_text(F.col("_m")).alias("month"), "loan_count",
        F.when(prev_m == F.add_months(F.col("_m"), -1), prev_n).otherwise(F.lit(0))
        .cast("long").alias("previous_count"))


LOAN_DURATION_BY_CATEGORY_SQL = """
SELECT b.category, count(*) AS returned_loans,
       avg(date_diff('day', l.issue_date, l.return_date)) AS avg_days,
       CAST(max(date_diff('day', l.issue_date, l.return_date)) AS INTEGER) AS max_days
FROM loans l JOIN books b ON l.book_id = b.book_id
WHERE l.issue_date IS NOT NULL AND l.return_date IS NOT NULL AND l.return_date >= l.issue_date
GROUP BY b.category
"""


def loan_duration_by_category(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Returned loans per category with mean and longest days out.

    Read off the (category, days) histogram.
    """
    return (duration_histogram(books, loans).groupBy("category")
            .agg(F.sum("n").alias("returned_loans"),
                 (F.sum(F.col("days") * F.col("n")) / F.sum("n")).cast("double").alias("avg_days"),
                 F.max("days").cast("int").alias("max_days")))


def duration_histogram(books: DataFrame, loans: DataFrame) -> DataFrame:
    """(category, days, n): how many returned loans of each category stayed out
    ``days`` days.  Days are whole numbers bounded by the calendar, so the
    histogram stays small however many loans there are."""
    return (loans_by_month_and_days(books, loans).filter(F.col("days").isNotNull())
            .groupBy("category", "days").agg(F.sum("n").alias("n")))


def approx_loan_duration_quantiles(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Median and 90th percentile of days out per category.

    Read off the (category, days) histogram, so the answers are exact values
    of the data and cost one small window per category.  For quantile q the
    answer is the days value whose share of values at or below it is closest
    to q, when that share is within 0.01 of q; with heavy ties no value may
    come that close, and the answer is then the smallest value whose share
    reaches q (so q lies between the shares below and at or below it).
    """
    hist = duration_histogram(books, loans)
    w_all = Window.partitionBy("category")
    w_cum = w_all.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("_total", F.sum("n").over(w_all))
            .withColumn("_cum", F.sum("n").over(w_cum)))

    def quantile(num: int, den: int) -> F.Column:
        # shares compared in integers: |cum / total - num / den| * 100 * den
        gap = F.abs(F.col("_cum") * 100 * den - F.col("_total") * 100 * num)
        close = F.min_by(F.col("days"), F.struct(gap, F.col("days")))
        close = F.when(F.min(gap) <= F.max("_total") * den, close)
        reaching = F.min(F.when(F.col("_cum") * den >= F.col("_total") * num, F.col("days")))
        return F.coalesce(close, reaching)

    return (hist.groupBy("category")
            .agg(F.max("_total").cast("long").alias("returned_loans"),
                 quantile(1, 2).cast("int").alias("p50_days"),
                 quantile(9, 10).cast("int").alias("p90_days")))
