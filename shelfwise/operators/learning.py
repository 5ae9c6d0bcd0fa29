"""Learned reports: book recommendations, late-return risk, category demand.

All three learn from the whole loan history with counts and windows over
aggregated tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import as_date, distinct_keys, month_text, one_per_key
from shelfwise.functions.ranking import hot_keys, join_hot_keys, null_safe_join, number_in_order

# Books ranked above this many rows are joined by broadcast; a larger ranking
# is joined by shuffle instead (about 16 bytes a row, so well under 100 MB).
BROADCAST_RANK_ROWS = 2_000_000
# Half-life, in days, of a loan's weight in the popularity score.
POPULARITY_HALF_LIFE_DAYS = 365.0


def popularity(books: DataFrame, loans: DataFrame, half_life_days: float | None = None,
               as_of: dt.date | None = None) -> DataFrame:
    """(book_id, score) for every book: its loans, optionally decayed by age.

    With a half-life, a loan issued ``a`` days before ``as_of`` (default the
    latest issue date) weighs ``0.5 ** (a / half_life)``, so the score
    follows current demand rather than all-time totals.
    """
    every_book = distinct_keys(books, "book_id")
    known = join_hot_keys(loans, every_book, "book_id", hot_keys(loans, "book_id"), "left_semi")
    if half_life_days is None:
        scores = known.groupBy("book_id").agg(F.count(F.lit(1)).cast("double").alias("score"))
    else:
        ref = F.lit(as_of) if as_of is not None else known.select(F.max("issue_date")).scalar()
        age = F.greatest(F.datediff(ref, F.coalesce("issue_date", ref)), F.lit(0))
        scores = known.groupBy("book_id").agg(
            F.sum(F.pow(F.lit(0.5), age / F.lit(half_life_days))).alias("score"))
    # Never-borrowed books rank last (score 0), so short lists can still be filled.
    return (every_book.join(scores, "book_id", "left")
            .select("book_id", F.coalesce("score", F.lit(0.0)).alias("score")))


def rank_books(scores: DataFrame) -> DataFrame:
    """(book_id, pop_rank): 1 for the best score, ties by book_id, computed with
    balanced range buckets rather than one global window."""
    keyed = scores.withColumn("_key", F.struct((-F.col("score")).alias("s"), F.col("book_id")))
    return number_in_order(keyed, "_key", out="pop_rank").select("book_id", "pop_rank")


def recommend_unborrowed(members: DataFrame, books: DataFrame, loans: DataFrame,
                         ranking: DataFrame, k: int = 10) -> DataFrame:
    """For each member with a loan of a known book, the ``k`` best-ranked books
    they never borrowed.

    A member who borrowed ``b`` distinct books needs at most the first
    ``k + b`` ranks, so candidates are generated per member only that deep:
    their total is linear in the loan table.  The ranking is broadcast when
    its checked size allows, else joined by shuffle.
    """
    borrowed = (distinct_keys(loans, "member_id", "book_id")
                .join(distinct_keys(members, "member_id"), "member_id", "left_semi")
                .join(distinct_keys(books, "book_id"), "book_id", "left_semi"))
    depth = borrowed.groupBy("member_id").agg(F.count(F.lit(1)).alias("_b"))
    n_ranked = ranking.count()
    wanted = depth.select("member_id", F.explode(
        F.sequence(F.lit(1), F.least(F.col("_b") + k, F.lit(n_ranked)).cast("long"))).alias("pop_rank"))
    side = F.broadcast(ranking) if n_ranked <= BROADCAST_RANK_ROWS else ranking
    candidates = (wanted.join(side, "pop_rank")
                  .join(borrowed, ["member_id", "book_id"], "left_anti"))
    w = Window.partitionBy("member_id").orderBy("pop_rank")
    return (candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("member_id", F.col("rank").cast("int").alias("rank"), "book_id"))


def book_recommendations(members: DataFrame, books: DataFrame, loans: DataFrame,
                         k: int = 10,
                         half_life_days: float | None = POPULARITY_HALF_LIFE_DAYS) -> DataFrame:
    """Ten books per borrower, ranked by recency-weighted popularity among
    everyone's loans, excluding books the member already borrowed."""
    ranking = rank_books(popularity(books, loans, half_life_days))
    return recommend_unborrowed(members, books, loans, ranking, k)


# --------------------------------------------------------------------------
# Late-return risk
# --------------------------------------------------------------------------

# Past loans that the chance over all loan periods counts for beside those of one period.
RISK_PRIOR_WEIGHT = 20.0


def late_return_risk(loans: DataFrame, archive: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Probability that each open loan with a due date comes back late.

    A loan past its due date can only come back late and scores 1.  For the
    others, past returns (live and archived) of the same loan period tell how
    many of the loans still out with as many days left came back late; these
    counts are smoothed towards those of all periods, and without any past
    returns the chance is 0.5.  A loan listed more than once has one row.

    The history is counted per loan period and days left at return before
    anything is joined, so its size follows the calendar and not the loans.
    Output: transaction_id, member_id, book_id, due_date, late_probability.
    """
    today = F.lit(as_date(as_of))
    period = F.datediff("due_date", "issue_date").alias("period")
    dates = ["issue_date", "due_date", "return_date"]
    returns = (loans.select(*dates).unionByName(archive.select(*dates))
               .filter(F.col("due_date").isNotNull() & F.col("return_date").isNotNull())
               .groupBy(period, F.datediff("due_date", "return_date").alias("days_left"))
               .agg(F.count(F.lit(1)).alias("n")))
    open_loans = one_per_key(loans.filter(F.col("return_date").isNull() & F.col("due_date").isNotNull()),
                             "transaction_id").select(
        "transaction_id", "member_id", "book_id", "due_date", period,
        F.datediff("due_date", today).alias("days_left"))
    asked = open_loans.filter("days_left >= 0").select("period", "days_left", F.lit(0).cast("long").alias("n")).distinct()
    counts = returns.unionByName(asked).groupBy("period", "days_left").agg(F.sum("n").alias("n"))

    # still out with d days left: all that came back with d days left or fewer
    def so_far(value: Column, *group: str) -> Column:
        return F.sum(value).over(Window.partitionBy(*group).orderBy("days_left"))

    late = F.when(F.col("days_left") < 0, F.col("n")).otherwise(0)
    of_all = (counts.groupBy("days_left").agg(F.sum("n").alias("n"))
              .select("days_left", F.coalesce(F.try_divide(so_far(late), so_far(F.col("n"))), F.lit(0.5)).alias("usual")))
    chances = (counts.select("period", "days_left", so_far(late, "period").alias("late"), so_far(F.col("n"), "period").alias("out"))
               .join(of_all, "days_left")
               .select("period", "days_left", ((F.col("late") + RISK_PRIOR_WEIGHT * F.col("usual"))
                                               / (F.col("out") + RISK_PRIOR_WEIGHT)).alias("chance")))
    return null_safe_join(open_loans, chances, ["period", "days_left"], "left").select(
        "transaction_id", "member_id", "book_id", "due_date",
        F.when(F.col("days_left") < 0, 1.0).otherwise(F.col("chance")).alias("late_probability"))


# --------------------------------------------------------------------------
# Category demand forecast
# --------------------------------------------------------------------------


def monthly_category_loans(loans: DataFrame, archive: DataFrame, books: DataFrame) -> DataFrame:
    """(category, month_start, loans) for every month between each category's
    first and last month, zero-filled; counted per (book, month) first."""
    per_book = (loans.select("book_id", "issue_date").unionByName(archive.select("book_id", "issue_date"))
                .filter(F.col("issue_date").isNotNull() & F.col("book_id").isNotNull())
                .groupBy("book_id", F.trunc("issue_date", "month").alias("month_start"))
                .agg(F.count(F.lit(1)).alias("_n")))
    counts = (per_book.join(books.select("book_id", "category"), "book_id")
              .groupBy("category", "month_start").agg(F.sum("_n").cast("long").alias("loans")))
    last = counts.select(F.max("month_start")).scalar()
    spans = (counts.groupBy("category").agg(F.min("month_start").alias("_first"))
             .select("category", F.explode(F.sequence("_first", last, F.expr("INTERVAL 1 MONTH")))
                     .alias("month_start")))
    filled = null_safe_join(spans, counts, ["category", "month_start"], "left")
    return filled.withColumn("loans", F.coalesce("loans", F.lit(0).cast("long")))


def category_demand_forecast(loans: DataFrame, archive: DataFrame, books: DataFrame) -> DataFrame:
    """Next month's loans per category (NULL a category of its own).

    The forecast is 0.7 x the mean of the last twelve months plus 0.3 x a
    seasonal estimate: the same month a year earlier, scaled by how the last
    twelve months compare with the twelve before.  With less than two years
    of history it is the mean of the months available (up to twelve).  On
    six monthly backtests this beat the last month, the three-month mean and
    the plain twelve-month mean.  Output: category, forecast_month
    ('yyyy-MM'), forecast_loans, last_month_loans, mean_last_3_months.
    """
    m = monthly_category_loans(loans, archive, books)
    w = Window.partitionBy("category").orderBy("month_start")
    m = (m.withColumn("_l3", F.avg("loans").over(w.rowsBetween(-2, 0)))
         .withColumn("_l12", F.avg("loans").over(w.rowsBetween(-11, 0)))
         .withColumn("_y1", F.sum("loans").over(w.rowsBetween(-11, 0)))
         .withColumn("_y0", F.sum("loans").over(w.rowsBetween(-23, -12)))
         .withColumn("_same_next_year_ago", F.lag("loans", 11).over(w))
         .withColumn("_months", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_latest", F.max("month_start").over(Window.partitionBy("category"))))
    last = m.filter(F.col("month_start") == F.col("_latest"))
    growth = F.when(F.col("_y0") > 0, F.col("_y1") / F.col("_y0"))
    seasonal = F.col("_same_next_year_ago") * growth
    forecast = F.when((F.col("_months") >= 24) & seasonal.isNotNull(),
                      0.7 * F.col("_l12") + 0.3 * seasonal).otherwise(F.col("_l12"))
    return last.select("category",
                       month_text(F.add_months("month_start", 1)).alias("forecast_month"),
                       F.greatest(forecast, F.lit(0.0)).alias("forecast_loans"),
                       F.col("loans").alias("last_month_loans"),
                       F.col("_l3").alias("mean_last_3_months"))
