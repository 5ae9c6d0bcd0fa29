"""Report jobs: read the tables a report needs from a table folder and run it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import circulation as C
from shelfwise.operators import communities as CM
from shelfwise.operators import estimates as E
from shelfwise.operators import feed as FD
from shelfwise.operators import fines as FI
from shelfwise.operators import history as H
from shelfwise.operators import insights as I
from shelfwise.operators import learning as L
from shelfwise.operators import planning as P
from shelfwise.operators import quality as Q
from shelfwise.operators import reports as R
from shelfwise.sources.tables import read_table


def _t(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, location, n) for n in names]


def search_books(spark: SparkSession, location: str, author: str = "Wrenna Thistlewood",
                 title_contains: str = "Harbour", ignore_case: bool = True) -> DataFrame:
    (books,) = _t(spark, location, "books")
    return R.search_books(books, author, title_contains, ignore_case)


def books_on_loan(spark, location):
    return R.books_on_loan(*_t(spark, location, "books"))


def available_books(spark, location):
    return R.available_books(*_t(spark, location, "books"))


def overdue_members(spark, location, as_of=None):
    return R.overdue_members(*_t(spark, location, "members", "loans"), as_of=as_of)


def top_books(spark, location, n: int = 5):
    return R.top_books(*_t(spark, location, "books", "loans"), n=n)


def late_returners(spark, location):
    return R.late_returners(*_t(spark, location, "members", "loans"))


def overdue_details(spark, location):
    return R.overdue_details(*_t(spark, location, "loans", "members", "books"))


def active_loans(spark, location):
    return R.active_loans(*_t(spark, location, "loans", "members", "books"))


def member_borrowing_history(spark, location):
    return R.member_borrowing_history(*_t(spark, location, "members", "loans", "books"))


def book_loan_counts(spark, location):
    return R.book_loan_counts(*_t(spark, location, "books", "loans"))


def least_borrowed_books(spark, location, n: int = 10):
    return R.least_borrowed_books(*_t(spark, location, "books", "loans"), n=n)


def same_category_pairs(spark, location):
    return R.same_category_pairs(*_t(spark, location, "members", "books", "loans"))


def category_pair_counts(spark, location):
    return R.category_pair_counts(*_t(spark, location, "members", "books", "loans"))


def member_book_candidates(spark, location, n: int = 50):
    return R.member_book_candidates(*_t(spark, location, "members", "books"), n=n)


def above_average_books(spark, location):
    return R.above_average_books(*_t(spark, location, "books", "loans"))


def high_fine_members(spark, location):
    return R.high_fine_members(*_t(spark, location, "members", "loans"))


def available_in_top_category(spark, location):
    return R.available_in_top_category(*_t(spark, location, "books", "loans"))


def most_active_members(spark, location):
    return R.most_active_members(*_t(spark, location, "members", "loans"))


def second_most_active_members(spark, location):
    return R.second_most_active_members(*_t(spark, location, "members", "loans"))


def monthly_fines(spark, location):
    return R.monthly_fines(*_t(spark, location, "loans"))


def rank_members(spark, location):
    return R.rank_members(*_t(spark, location, "members", "loans"))


def member_activity_quartiles(spark, location):
    return R.member_activity_quartiles(*_t(spark, location, "members", "loans"))


def category_share(spark, location):
    return R.category_share(*_t(spark, location, "books", "loans"))


def previous_loan_dates(spark, location):
    return R.previous_loan_dates(*_t(spark, location, "loans"))


def member_loan_counts(spark, location):
    return R.member_loan_counts(*_t(spark, location, "members", "loans"))


def members_with_fines(spark, location):
    return R.members_with_fines(*_t(spark, location, "members", "loans"))


def member_lifetime_stats(spark, location):
    return H.member_lifetime_stats(*_t(spark, location, "members", "loans", "loan_archive"))


def book_lifetime_popularity(spark, location):
    return H.book_lifetime_popularity(*_t(spark, location, "books", "loans", "loan_archive"))


def loan_history(spark, location):
    return H.loan_history(*_t(spark, location, "loans", "loan_archive"))


def yearly_circulation(spark, location):
    return H.yearly_circulation(*_t(spark, location, "books", "loans", "loan_archive"))


def members_without_loans(spark, location):
    return H.members_without_loans(*_t(spark, location, "members", "loans", "loan_archive"))


def top_books_per_year(spark, location, n: int = 3):
    return H.top_books_per_year(*_t(spark, location, "books", "loans"), n=n)


# Fines, circulation trends, data quality and the status feed --------------



def calculate_fines(spark, location, as_of=None):
    return FI.calculate_fines(*_t(spark, location, "loans"), as_of=as_of)


def fine_reconciliation(spark, location):
    return FI.fine_reconciliation(*_t(spark, location, "loans"))


def overdue_notices(spark, location, as_of=None):
    return FI.overdue_notices(*_t(spark, location, "loans", "members", "books"), as_of=as_of)


def member_fine_statement(spark, location, as_of=None):
    return FI.member_fine_statement(*_t(spark, location, "members", "loans"), as_of=as_of)


def fine_trend_by_type(spark, location):
    return FI.fine_trend_by_type(*_t(spark, location, "members", "loans"))


def category_monthly_trend(spark, location):
    return C.category_monthly_trend(*_t(spark, location, "books", "loans"))


def loan_duration_by_category(spark, location):
    return C.loan_duration_by_category(*_t(spark, location, "books", "loans"))


def approx_loan_duration_quantiles(spark, location):
    return C.approx_loan_duration_quantiles(*_t(spark, location, "books", "loans"))


def approx_distinct_borrowers_per_book(spark, location):
    return E.approx_distinct_borrowers_per_book(*_t(spark, location, "loans"))


def approx_distinct_borrowers_per_category(spark, location):
    return E.approx_distinct_borrowers_per_category(*_t(spark, location, "books", "loans"))


def stock_reconciliation(spark, location):
    return Q.stock_reconciliation(*_t(spark, location, "books", "loans"))


def status_transition_counts(spark, location):
    return FD.status_transition_counts(*_t(spark, location, "loan_status_updates"))


def loan_status_as_of(spark, location, at=None):
    return FD.loan_status_as_of(*_t(spark, location, "loan_status_updates"), at=at)


# Communities and learned reports ---------------------------------------------


def member_interest_components(spark, location):
    return CM.member_interest_components(*_t(spark, location, "members", "loans", "books"))


def book_recommendations(spark, location, k: int = 10):
    return L.book_recommendations(*_t(spark, location, "members", "books", "loans"), k=k)


def late_return_risk(spark, location, as_of=None):
    return L.late_return_risk(*_t(spark, location, "loans", "loan_archive"), as_of=as_of)


def category_demand_forecast(spark, location):
    return L.category_demand_forecast(*_t(spark, location, "loans", "loan_archive", "books"))


# Planning reports ---------------------------------------------------------


def overdue_by_membership_type(spark, location, as_of=None):
    return I.overdue_by_membership_type(*_t(spark, location, "members", "loans"), as_of=as_of)


def member_category_affinity(spark, location):
    return I.member_category_affinity(*_t(spark, location, "members", "books", "loans"))


def book_turnover(spark, location, as_of=None, days: int = 365):
    return I.book_turnover(*_t(spark, location, "books", "loans"), as_of=as_of, days=days)


def overdue_aging(spark, location, as_of=None):
    return I.overdue_aging(*_t(spark, location, "loans"), as_of=as_of)


def desk_activity_by_hour(spark, location):
    return I.desk_activity_by_hour(*_t(spark, location, "stock_events"))


def member_retention(spark, location):
    return I.member_retention(*_t(spark, location, "members", "loans", "loan_archive"))


def books_borrowed_together(spark, location, n: int = 5, min_shared: int = 2):
    return P.books_borrowed_together(*_t(spark, location, "books", "members", "loans", "loan_archive"),
                                     n=n, min_shared=min_shared)


def peak_copies_out(spark, location, as_of=None):
    return P.peak_copies_out(*_t(spark, location, "books", "loans"), as_of=as_of)
