"""Edge cases on small tables built in the test (all rows are made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import reports as R
from shelfwise.operators import stock as ST
from shelfwise.operators import upkeep as U
from shelfwise.sources.tables import load_rows

D = dt.date


def loans_of(spark, rows):
    return load_rows(spark, "loans", rows)


def test_archive_boundaries(spark):
    loans = loans_of(spark, [
        (1, 1, 1, D(2023, 1, 1), None, D(2023, 6, 30), None, "Returned"),   # before cutoff: moves
        (2, 1, 1, D(2023, 1, 1), None, D(2023, 7, 1), None, "Returned"),    # on the cutoff: stays
        (3, 1, 1, D(2023, 1, 1), None, None, None, "Returned"),             # no return date: stays
        (4, 1, 1, D(2020, 1, 1), None, D(2020, 2, 1), None, "returned"),    # other case: stays
        (5, 1, 1, D(2020, 1, 1), None, D(2020, 2, 1), None, None),          # NULL status: stays
        (1, 1, 1, D(2023, 1, 1), None, D(2023, 6, 30), None, "Returned"),   # repeat: both move
    ])
    archive = loans.limit(0)
    live, new_archive = U.archive_loans(loans, archive, as_of=D(2025, 7, 1))
    assert sorted(r.transaction_id for r in new_archive.collect()) == [1, 1]
    assert sorted(r.transaction_id for r in live.collect()) == [2, 3, 4, 5]


def test_archive_cutoff_on_leap_day(spark):
    loans = loans_of(spark, [
        (1, 1, 1, None, None, D(2022, 2, 27), None, "Returned"),
        (2, 1, 1, None, None, D(2022, 2, 28), None, "Returned"),
    ])
    live, moved = U.archive_loans(loans, loans.limit(0), as_of=D(2024, 2, 29))
    assert [r.transaction_id for r in moved.collect()] == [1]


def test_eras_at_the_boundaries(spark):
    books = load_rows(spark, "books", [
        (1, "a", None, None, D(1999, 12, 31), None, "x", 1, 1, None),
        (2, "b", None, None, D(2000, 1, 1), None, "x", 1, 1, None),
        (3, "c", None, None, D(2010, 12, 31), None, "x", 1, 1, None),
        (4, "d", None, None, D(2011, 1, 1), None, "x", 1, 1, None),
        (5, "e", None, None, None, None, None, 1, 1, None),
    ])
    got = {r.book_id: r.category for r in U.classify_eras(books).collect()}
    assert got == {1: "Classic", 2: "Standard", 3: "Standard", 4: "Modern", 5: "Modern"}
    again = {r.book_id: r.category for r in U.classify_eras(U.classify_eras(books)).collect()}
    assert again == got


def members_of(spark, rows):
    return load_rows(spark, "members", rows)


def test_second_most_active_is_empty_when_counts_are_equal(spark):
    members = members_of(spark, [(i, "F", "L", None, None, None, None, "Student") for i in (1, 2, 3)])
    loans = loans_of(spark, [(i, i, 1, None, None, None, None, "Pending") for i in (1, 2, 3)])
    assert R.second_most_active_members(members, loans).isEmpty()
    assert R.most_active_members(members, loans).count() == 3


def test_category_share_without_loans_is_null(spark):
    books = load_rows(spark, "books", [(1, "a", None, None, D(2000, 1, 1), None, "x", 1, 1, None),
                                       (2, "b", None, None, D(2000, 1, 1), None, None, 1, 1, None)])
    rows = R.category_share(books, loans_of(spark, []).limit(0)).collect()
    assert {(r.category, r.category_transaction_count, r.percentage_contribution) for r in rows} == {
        ("x", 0, None), (None, 0, None)}


def test_category_share_rounds_half_up(spark):
    books = load_rows(spark, "books", [(1, "a", None, None, D(2000, 1, 1), None, "x", 1, 1, None)])
    # 23 of 40 loans is 57.5 %; 1 of 8 is 12.5 % -> rounds exactly at the half
    loans = loans_of(spark, [(i, 1, 1 if i < 23 else None, None, None, None, None, None)
                             for i in range(40)])
    (row,) = [r for r in R.category_share(books, loans).collect() if r.category == "x"]
    assert row.percentage_contribution == Decimal("57.50")
    loans = loans_of(spark, [(i, 1, 1 if i < 1 else None, None, None, None, None, None)
                             for i in range(1600)])
    (row,) = R.category_share(books, loans).collect()
    assert row.percentage_contribution == Decimal("0.06")  # 0.0625 rounds half up to 0.06


def test_issue_ids_start_at_one_and_skip_failed_requests(spark):
    books = load_rows(spark, "books", [(10, "t", None, None, D(2000, 1, 1), None, None, 1, 1, None),
                                       (11, "u", None, None, D(2000, 1, 1), None, None, 1, None, None)])
    members = members_of(spark, [(1, "F", "L", None, None, None, None, "Student")])
    requests = spark.createDataFrame(
        [(1, 99, 10, None), (2, 1, 10, None), (3, None, 10, None), (4, 1, 11, None),
         (5, 1, 12, None), (6, None, None, None)],
        "request_seq long, member_id long, book_id long, requested_at timestamp")
    outcomes, new, books_after = ST.issue_books(books, members, loans_of(spark, []).limit(0),
                                                requests, as_of=D(2025, 6, 15))
    got = {r.request_seq: (r.reason, r.transaction_id, r.message) for r in outcomes.collect()}
    assert got == {
        1: ("unknown_member", None, "Error: Could not issue book."),
        2: ("issued", 1, "Book issued successfully. Transaction ID: 1"),
        3: ("out_of_stock", None, "Error: Book not available for issuing."),
        4: ("unknown_stock", None, "Error: Book does not exist."),
        5: ("unknown_book", None, "Error: Book not available for issuing."),
        6: ("unknown_book", None, "Error: Book not available for issuing."),
    }
    (loan,) = new.collect()
    assert (loan.transaction_id, loan.due_date, loan.status, loan.fine_amount) == (
        1, D(2025, 6, 29), "Pending", Decimal("0.00"))
    assert {r.book_id: r.available_copies for r in books_after.collect()} == {10: 0, 11: None}


def test_returns_trigger_rules(spark):
    books = load_rows(spark, "books", [(2, "t", None, None, D(2000, 1, 1), None, None, 3, 2, None),
                                       (3, "u", None, None, D(2000, 1, 1), None, None, 1, None, None)])
    feed = spark.createDataFrame(
        [(1, 20, 2, "Pending", "Returned", None),
         (2, 20, 2, "Returned", "Overdue", None),    # reopened: takes nothing back
         (3, 20, 2, "Overdue", "Returned", None),    # returned again: counts again
         (3, 20, 2, "Overdue", "Returned", None),    # re-delivery of update 3
         (4, 21, 2, None, "Returned", None),         # NULL old status: no return
         (5, 22, 2, "Returned", "Returned", None),   # no-op
         (6, 23, 2, "Pending", "returned", None),    # other case: no return
         (7, 24, 3, "Pending", "Returned", None),    # NULL stock stays NULL
         (8, 25, 99, "Pending", "Returned", None)],  # unknown book
        "update_seq long, transaction_id long, book_id long, old_status string, "
        "new_status string, changed_at timestamp")
    got = {r.book_id: r.available_copies for r in ST.apply_returns(books, feed).collect()}
    assert got == {2: 4, 3: None}


def test_monthly_fines_put_the_unreturned_month_first(spark):
    loans = loans_of(spark, [
        (1, 1, 1, None, None, D(2025, 5, 3), "2.00", None),
        (2, 1, 1, None, None, None, "3.00", None),
        (3, 1, 1, None, None, D(2025, 4, 1), "0.00", None),
        (4, 1, 1, None, None, D(2025, 6, 9), "5.00", None),
    ])
    rows = R.monthly_fines(loans).orderBy(F.col("month").asc_nulls_first()).collect()
    assert [(r.month, r.monthly_fine, r.running_total) for r in rows] == [
        (None, Decimal("3.00"), Decimal("3.00")), ("2025-05", Decimal("2.00"), Decimal("5.00")),
        ("2025-06", Decimal("5.00"), Decimal("10.00"))]


def test_previous_loan_dates_with_repeats_and_same_day_loans(spark):
    loans = loans_of(spark, [
        (5, 1, 1, D(2025, 5, 10), None, None, None, None),
        (3, 1, 1, D(2025, 5, 10), None, None, None, None),
        (3, 1, 1, D(2025, 5, 10), None, None, None, None),
        (9, 1, 1, None, None, None, None, None),
        (1, 1, 1, D(2025, 6, 1), None, None, None, None),
        (2, None, 1, D(2025, 6, 1), None, None, None, None),
    ])
    got = sorted((r.member_id or 0, r.transaction_id, r.previous_transaction_date or D(1, 1, 1))
                 for r in R.previous_loan_dates(loans).collect())
    assert got == sorted([
        (1, 9, D(1, 1, 1)), (1, 3, D(1, 1, 1)), (1, 3, D(2025, 5, 10)), (1, 5, D(2025, 5, 10)),
        (1, 1, D(2025, 5, 10)), (0, 2, D(1, 1, 1))])


def test_high_fine_members_ignore_null_types_and_totals(spark):
    members = members_of(spark, [(1, "A", "A", None, None, None, None, "Student"),
                                 (2, "B", "B", None, None, None, None, "Student"),
                                 (3, "C", "C", None, None, None, None, None),
                                 (4, "D", "D", None, None, None, None, "Student")])
    loans = loans_of(spark, [(1, 1, 1, None, None, None, "10.00", None),
                             (2, 2, 1, None, None, None, "2.00", None),
                             (3, 3, 1, None, None, None, "50.00", None),
                             (4, 4, 1, None, None, None, None, None)])
    assert [r.member_id for r in R.high_fine_members(members, loans).collect()] == [1]


def test_search_folds_case_but_not_accents_or_spaces(spark):
    # Made-up titles and authors; accents spelled out as code points.
    zoe, zoe_decomposed = "Zo\u00e9", "Zoe\u0301"
    books = load_rows(spark, "books", [
        (1, "The \u00c4RBOUR Lights", f"{zoe} Smith", None, D(2000, 1, 1), None, None, 1, 1, None),
        (2, "the \u00e4rbour lights", "ZO\u00c9 SMITH", None, D(2000, 1, 1), None, None, 1, 1, None),
        (3, "\u00c4rbour", f"{zoe_decomposed} Smith", None, D(2000, 1, 1), None, None, 1, 1, None),
        (4, "Ha\u0308rbour", f"{zoe} Smith", None, D(2000, 1, 1), None, None, 1, 1, None),
        (5, "\u00c4rbour", f"{zoe} Smith ", None, D(2000, 1, 1), None, None, 1, 1, None),
        (6, None, f"{zoe} Smith", None, D(2000, 1, 1), None, None, 1, 1, None),
        (7, "Arbour", f"{zoe} Smith", None, D(2000, 1, 1), None, None, 1, 1, None),
    ])
    # 3: decomposed accent in the author; 4: decomposed umlaut in the title;
    # 5: trailing space; 6: NULL title; 7: no umlaut.
    assert ids(R.search_books(books, f"{zoe.lower()} smith", "\u00e4rbour"), "book_id") == [1, 2]
    assert ids(R.search_books(books, f"{zoe} Smith", "\u00c4RBOUR", ignore_case=False),
               "book_id") == [1]


def ids(df, col):
    return sorted(r[col] for r in df.collect())
