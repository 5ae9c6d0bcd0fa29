"""Each report against its SQL statement, on the sf0.01 tables and the odd tables."""

import pytest

from shelfwise.operators import history as H
from shelfwise.operators import insights as I
from shelfwise.operators import reports as R
from shelfwise.plans import reports as jobs

from conftest import sf
from sql_check import assert_same

CASES = [
    ("search_books", R.SEARCH_BOOKS_SQL),
    ("books_on_loan", R.BOOKS_ON_LOAN_SQL),
    ("available_books", R.AVAILABLE_BOOKS_SQL),
    ("overdue_members", R.OVERDUE_MEMBERS_SQL),
    ("top_books", R.TOP_BOOKS_SQL),
    ("late_returners", R.LATE_RETURNERS_SQL),
    ("overdue_details", R.OVERDUE_DETAILS_SQL),
    ("active_loans", R.ACTIVE_LOANS_SQL),
    ("member_borrowing_history", R.MEMBER_BORROWING_HISTORY_SQL),
    ("book_loan_counts", R.BOOK_LOAN_COUNTS_SQL),
    ("least_borrowed_books", R.LEAST_BORROWED_BOOKS_SQL),
    ("category_pair_counts", R.CATEGORY_PAIR_COUNTS_SQL),
    ("member_book_candidates", R.MEMBER_BOOK_CANDIDATES_SQL),
    ("above_average_books", R.ABOVE_AVERAGE_BOOKS_SQL),
    ("high_fine_members", R.HIGH_FINE_MEMBERS_SQL),
    ("available_in_top_category", R.AVAILABLE_IN_TOP_CATEGORY_SQL),
    ("most_active_members", R.MOST_ACTIVE_MEMBERS_SQL),
    ("second_most_active_members", R.SECOND_MOST_ACTIVE_MEMBERS_SQL),
    ("monthly_fines", R.MONTHLY_FINES_SQL),
    ("rank_members", R.RANK_MEMBERS_SQL),
    ("member_activity_quartiles", R.MEMBER_ACTIVITY_QUARTILES_SQL),
    ("category_share", R.CATEGORY_SHARE_SQL),
    ("previous_loan_dates", R.PREVIOUS_LOAN_DATES_SQL),
    ("member_loan_counts", R.MEMBER_LOAN_COUNTS_SQL),
    ("members_with_fines", R.MEMBERS_WITH_FINES_SQL),
    ("member_lifetime_stats", H.MEMBER_LIFETIME_STATS_SQL),
    ("book_lifetime_popularity", H.BOOK_LIFETIME_POPULARITY_SQL),
    ("loan_history", H.LOAN_HISTORY_SQL),
    ("yearly_circulation", H.YEARLY_CIRCULATION_SQL),
    ("members_without_loans", H.MEMBERS_WITHOUT_LOANS_SQL),
    ("top_books_per_year", H.TOP_BOOKS_PER_YEAR_SQL),
    ("overdue_by_membership_type", I.OVERDUE_BY_MEMBERSHIP_TYPE_SQL),
    ("member_category_affinity", I.MEMBER_CATEGORY_AFFINITY_SQL),
    ("book_turnover", I.BOOK_TURNOVER_SQL),
    ("overdue_aging", I.OVERDUE_AGING_SQL),
    ("desk_activity_by_hour", I.DESK_ACTIVITY_BY_HOUR_SQL),
    ("member_retention", I.MEMBER_RETENTION_SQL),
]

ORDERED = {"book_loan_counts", "least_borrowed_books", "category_share", "top_books",
           "member_book_candidates"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, name, sql, folder):
    location = sf(folder)
    df = getattr(jobs, name)(spark, location)
    assert_same(df, sql, location, ordered=name in ORDERED)
