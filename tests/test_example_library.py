"""A small harbour-town library made up for these tests, with results worked out by hand.

It has a book nobody borrowed, a member without loans, missing values, and one
book that most loans are for.  "Today" is 2024-03-20.
"""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import fines as FI
from shelfwise.operators import history as H
from shelfwise.operators import quality as Q
from shelfwise.operators import registration as REG
from shelfwise.operators import reports as R
from shelfwise.operators import stock as ST
from shelfwise.operators import upkeep as U
from shelfwise.sources.tables import load_rows

TODAY = dt.date(2024, 3, 20)

BOOKS = [
    (11, "Tidal Gardens", "Mirela Osei", "Quay Press", "2021-09-04", "T-11", "Nature", 3, 1, "18.50"),
    (12, "Copper Lanterns", "Ruben Aalto", "Nordfold", "1987-02-17", "T-12", "Novels", 1, 0, "9.00"),
    (13, "Salt and Signal", "Mirela Osei", None, "2006-05-30", None, "Nature", 2, 2, None),
    (14, "Knots for Sailors", "Petra Vance", "Quay Press", "1999-12-31", "T-14", "Crafts", 4, 3, "12.25"),
    (15, "The Unread Atlas", None, None, "2015-01-01", "T-15", None, 1, 1, "30.00"),
]
MEMBERS = [
    (21, "Ines", "Marrow", "ines@lib.example", "0700111", "4 Mill Row", "2022-05-01", "Student"),
    (22, "Tobias", "Fenn", "tobias@lib.example", None, "9 Pier End", "2020-11-12", "Staff"),
    (23, "Yuki", "Sandoval", None, "0700333", None, "2023-02-28", "Student"),
    (24, "Olu", "Brandt", "olu@lib.example", "0700444", "1 Gull Lane", "2024-01-02", "Student"),
    (25, "Greta", "Lind", "greta@lib.example", "0700555", None, "2019-08-08", "Staff"),
]
LOANS = [
    (31, 21, 11, "2024-01-05", "2024-01-19", "2024-01-23", "20.00", "Returned"),
    (32, 21, 12, "2024-02-10", "2024-02-24", None, "0.00", "Overdue"),
    (33, 22, 11, "2024-02-01", "2024-02-15", "2024-02-14", "0.00", "Returned"),
    (34, 22, 14, "2024-03-10", "2024-03-24", None, None, "Pending"),
    (35, 23, 13, "2024-01-20", "2024-02-03", "2024-02-04", "3.00", "Returned"),
    (36, 21, 11, "2024-03-01", "2024-03-15", None, "0.00", "Pending"),
    (37, 25, 11, "2024-03-02", "2024-03-16", "2024-03-12", "0.00", "Returned"),
]


@pytest.fixture(scope="module")
def lib(spark):
    return load_rows(spark, "books", BOOKS), load_rows(spark, "members", MEMBERS), load_rows(spark, "loans", LOANS)


def pick(df, *columns):
    """{first column: second column}, or the sorted values of a single column."""
    rows = df.select(*columns).collect()
    return dict(map(tuple, rows)) if len(columns) == 2 else sorted(r[0] for r in rows)


def test_catalogue(lib):
    books, members, loans = lib
    assert Q.check_constraints(books, members, loans).isEmpty()
    assert pick(R.search_books(books, "Mirela Osei", "Signal"), "book_id") == [13]
    assert pick(R.books_on_loan(books), "book_id") == [11, 12, 14]
    assert pick(R.available_in_top_category(books, loans), "book_id") == [11, 13]
    assert pick(U.classify_eras(books), "book_id", "category") == {
        11: "Modern", 12: "Classic", 13: "Standard", 14: "Classic", 15: "Modern"}


def test_loans_per_book(lib):
    books, members, loans = lib
    assert pick(R.book_loan_counts(books, loans), "book_id", "transaction_count") == {11: 4, 12: 1, 13: 1, 14: 1, 15: 0}
    assert tuple(R.top_books(books, loans).first())[::2] == (11, 4)
    assert pick(R.above_average_books(books, loans), "book_id") == [11]
    assert pick(R.category_share(books, loans), "category", "percentage_contribution") == {
        "Nature": Decimal("71.43"), "Novels": Decimal("14.29"), "Crafts": Decimal("14.29"), None: 0}


def test_members(lib):
    books, members, loans = lib
    assert pick(R.overdue_members(members, loans, TODAY), "member_id") == [21]
    assert pick(R.late_returners(members, loans), "member_id") == [21, 23]
    assert pick(R.second_most_active_members(members, loans), "member_id") == [22]
    assert pick(R.rank_members(members, loans), "member_id", "rank_within_type") == {21: 1, 23: 2, 24: 3, 22: 1, 25: 2}
    assert pick(H.members_without_loans(members, loans, loans.limit(0)), "member_id") == [24]
    before = pick(R.previous_loan_dates(loans), "transaction_id", "previous_transaction_date")
    assert before[36] == dt.date(2024, 2, 10) and before[31] is None
    pairs = R.same_category_pairs(members, books, loans)
    assert pick(pairs.groupBy("category").count(), "category", "count") == {"Nature": 12}


def test_fines(lib):
    books, members, loans = lib
    owed = pick(FI.calculate_fines(loans, TODAY), "transaction_id", "fine")
    assert {k: v for k, v in owed.items() if v} == {31: 20, 32: 125, 35: 5, 36: 25}
    again = FI.recompute_fines(loans)
    assert pick(again, "transaction_id", "fine_amount") == {31: 20, 32: 0, 33: 0, 34: None, 35: 5, 36: 0, 37: 0}
    assert pick(R.high_fine_members(members, loans), "member_id", "total_fine") == {21: 20}
    running = pick(R.monthly_fines(loans), "month", "running_total")
    assert (running["2024-01"], running["2024-02"]) == (20, 23)


def test_archive(lib):
    loans = lib[2]
    live, archive = U.archive_loans(loans, loans.limit(0), as_of=dt.date(2026, 2, 1))
    assert pick(archive, "transaction_id") == [31] and live.count() == 6


def test_registration(spark, lib):
    members = lib[1]
    asked = spark.createDataFrame(
        [(1, 26, "Ivo", "Marrow", "INES@lib.example", "0700666", None, "Student", None),
         (2, 27, "Noor", "Haas", "noor@lib.example", "0700777", None, "Staff", None)],
        "request_seq long, member_id long, first_name string, last_name string, email string, "
        "phone string, address string, membership_type string, submitted_at timestamp")
    admitted, outcomes = REG.register_members(members, asked, TODAY)
    assert pick(outcomes, "request_seq", "accepted") == {1: False, 2: True}
    assert pick(admitted, "member_id") == [21, 22, 23, 24, 25, 27]


def test_desk(spark, lib):
    books, members, loans = lib
    asked = spark.createDataFrame([(1, 23, 11, None), (2, 24, 11, None)],
                                  "request_seq long, member_id long, book_id long, requested_at timestamp")
    outcomes, new, _ = ST.issue_books(books, members, loans, asked, as_of=TODAY)
    assert pick(outcomes, "request_seq", "transaction_id") == {1: 38, 2: None}
    assert pick(new, "due_date") == [dt.date(2024, 4, 3)]
    edits = spark.createDataFrame(
        [(1, 32, 12, "Overdue", "Returned", None), (2, 33, 11, "Returned", "Returned", None)],
        "update_seq long, transaction_id long, book_id long, old_status string, new_status string, changed_at timestamp")
    stock = pick(ST.apply_returns(books, edits), "book_id", "available_copies")
    assert (stock[11], stock[12]) == (1, 1)
    events = spark.createDataFrame([(1, 12, "issue", None), (2, 12, "return", None), (3, 12, "issue", None)],
                                   "seq long, book_id long, kind string, event_time timestamp")
    replayed = ST.replay_stock(books, events).orderBy("seq").collect()
    assert [(r.granted, r.available_after) for r in replayed] == [(False, 0), (True, 1), (True, 0)]
