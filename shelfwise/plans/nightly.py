"""The nightly report run: every circulation report in one job, each written
to its own folder, with a summary of rows written per report."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.circulation import loans_by_month_and_days
from shelfwise.operators.estimates import book_borrower_sketches
from shelfwise.operators.reports import active_loans, counts_per_book, loan_counts, member_category_loans
from shelfwise.plans import reports as R
from shelfwise.sources.tables import new_output_location, read_tables, read_written, write_table

# The nightly set: every report over books, members and loans.  The full list
# of member pairs per category is quadratic in the borrowers of a category and
# is left to its own job; the nightly set carries its per-category counts.
NIGHTLY_REPORTS = {
    "books_on_loan": R.books_on_loan,
    "available_books": R.available_books,
    "overdue_members": R.overdue_members,
    "top_books": R.top_books,
    "late_returners": R.late_returners,
    "overdue_details": R.overdue_details,
    "active_loans": R.active_loans,
    "book_loan_counts": R.book_loan_counts,
    "least_borrowed_books": R.least_borrowed_books,
    "category_pair_counts": R.category_pair_counts,
    "above_average_books": R.above_average_books,
    "high_fine_members": R.high_fine_members,
    "available_in_top_category": R.available_in_top_category,
    "most_active_members": R.most_active_members,
    "second_most_active_members": R.second_most_active_members,
    "monthly_fines": R.monthly_fines,
    "rank_members": R.rank_members,
    "member_activity_quartiles": R.member_activity_quartiles,
    "category_share": R.category_share,
    "previous_loan_dates": R.previous_loan_dates,
    "member_loan_counts": R.member_loan_counts,
    "members_with_fines": R.members_with_fines,
    "member_borrowing_history": R.member_borrowing_history,
    "overdue_notices": R.overdue_notices,
    "member_fine_statement": R.member_fine_statement,
    "fine_trend_by_type": R.fine_trend_by_type,
    "category_monthly_trend": R.category_monthly_trend,
    "stock_reconciliation": R.stock_reconciliation,
    "top_books_per_year": R.top_books_per_year,
    "calculate_fines": R.calculate_fines,
    "fine_reconciliation": R.fine_reconciliation,
    "loan_duration_by_category": R.loan_duration_by_category,
    "approx_loan_duration_quantiles": R.approx_loan_duration_quantiles,
    "approx_distinct_borrowers_per_book": R.approx_distinct_borrowers_per_book,
    "approx_distinct_borrowers_per_category": R.approx_distinct_borrowers_per_category,
    "overdue_by_membership_type": R.overdue_by_membership_type,
    "member_category_affinity": R.member_category_affinity,
    "book_turnover": R.book_turnover,
    "overdue_aging": R.overdue_aging,
    "member_book_candidates": R.member_book_candidates,
}


def shared_steps(spark: SparkSession, location: str) -> Iterator[DataFrame]:
    """Steps that several nightly reports begin with, as those reports state them.

    Later steps hold earlier ones, so keep each before asking for the next."""
    books, members, loans = read_tables(spark, location, "books", "members", "loans")
    yield loan_counts(loans, "book_id")
    yield loan_counts(loans, "member_id")
    yield counts_per_book(books, loans, "n")
    yield member_category_loans(books, loans)
    yield loans_by_month_and_days(books, loans)
    yield book_borrower_sketches(loans)
    yield active_loans(loans, members, books)


def nightly_reports(spark: SparkSession, location: str, output: str | None = None,
                    parallel: int = 4) -> DataFrame:
    """Write each nightly report to ``<output>/<report>.parquet``; returns
    (report, row_count) counted on the written folders.

    Reports are independent, so up to ``parallel`` of them are submitted at
    once from separate threads: small reports then share the executors
    instead of leaving them idle between jobs.  A failing report fails the run.
    ``shared_steps`` are kept on the executors' disks for the run, where Spark
    finds them for each report that holds the same step.
    """
    out = output or new_output_location(spark, "nightly_reports")

    def run(name: str) -> str:
        return write_table(NIGHTLY_REPORTS[name](spark, location), out, name)

    shared = []
    try:
        for step in shared_steps(spark, location):
            if step.storageLevel == StorageLevel.NONE:
                shared.append(step.persist(StorageLevel.DISK_ONLY))
                step.count()
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for done in [pool.submit(inheritable_thread_target(spark)(run), n) for n in NIGHTLY_REPORTS]:
                done.result()
    finally:
        for step in shared:
            step.unpersist()
    counts = [read_written(spark, out, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report"), "row_count") for name in NIGHTLY_REPORTS]
    return reduce(DataFrame.unionByName, counts)
