"""Table loading and layout, constraint checks, and the approximate reports."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.quality import check_constraints
from shelfwise.plans import reports as report_jobs
from shelfwise.plans import upkeep as jobs
from shelfwise.sources.tables import SchemaMismatch, read_table, read_written

from conftest import sf
from sql_check import duck_rows


def test_load_library_tables_counts_and_replaces(spark, scratch):
    location = sf("odd")
    first = {r.table_name: r.row_count for r in jobs.load_library_tables(spark, location, scratch).collect()}
    again = {r.table_name: r.row_count for r in jobs.load_library_tables(spark, location, scratch).collect()}
    for t in ("books", "members", "loans"):
        n = pq.read_metadata(os.path.join(location, f"{t}.parquet")).num_rows
        assert first[t] == again[t] == n
    written = read_written(spark, scratch, "loans")
    assert written.exceptAll(read_table(spark, location, "loans")).isEmpty()


def test_load_library_tables_rejects_mistyped_file(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for t in ("books", "members"):
        pq.write_table(pq.read_table(os.path.join(sf("odd"), f"{t}.parquet")),
                       os.path.join(src, f"{t}.parquet"))
    # A deliberately broken export: book_id stored as text.
    loans = pq.read_table(os.path.join(sf("odd"), "loans.parquet"))
    loans = loans.set_column(loans.schema.get_field_index("book_id"), "book_id",
                             loans.column("book_id").cast(pa.string()))
    pq.write_table(loans, os.path.join(src, "loans.parquet"))
    out = os.path.join(scratch, "out")
    with pytest.raises(SchemaMismatch):
        jobs.load_library_tables(spark, src, out)
    assert not os.path.exists(out)


def test_clustered_lookups_return_the_same_rows(spark, scratch):
    location = sf("odd")
    written = jobs.write_clustered_tables(spark, location, scratch)
    loans = read_table(spark, location, "loans")
    books = read_table(spark, location, "books")
    assert written.exceptAll(loans).isEmpty() and loans.exceptAll(written).isEmpty()
    hot_book = loans.groupBy("book_id").count().orderBy(F.desc("count")).first().book_id
    member = loans.filter(F.col("member_id").isNotNull()).first().member_id
    some = books.filter(F.col("author").isNotNull()).first()
    for column, value, table in (("book_id", hot_book, loans), ("member_id", member, loans),
                                 ("author", some.author, books), ("title", some.title, books)):
        got = jobs.lookup(spark, scratch, column, value)
        want = table.filter(F.col(column) == value)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    plan = jobs.lookup(spark, scratch, "book_id", hot_book)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(book_id), EqualTo(book_id," in plan


def test_planted_violations_are_each_found(spark):
    # Made-up rows, each breaking one declared rule on purpose.
    odd = sf("odd")
    b_schema = read_table(spark, odd, "books").schema
    m_schema = read_table(spark, odd, "members").schema
    l_schema = read_table(spark, odd, "loans").schema
    d = dt.date(2001, 1, 1)
    books = spark.createDataFrame([
        (1, "Fine", "A", "P", d, "I1", "C", 1, 1, None),
        (2, "x" * 26, "A", "P", d, "I2", "C", 1, 1, None),      # title one character too long
        (3, None, "A", "P", d, "I1", "C", 1, 1, None),          # NULL title, shared isbn
        (3, "Dup", "A", "P", None, None, "C", 1, 1, None),      # repeated key, NULL year
    ], b_schema)
    members = spark.createDataFrame([
        (1, "F", "L", "Same@x", "01", "a" * 50, d, "Student"),
        (2, "F", "L", "same@x", "01", "a" * 51, d, "Staff"),    # email differs only in case
        (3, "F", "L", None, None, None, d, "Institution"),      # type over 10 characters
    ], m_schema)
    loans = spark.createDataFrame([
        (10, 1, 1, d, d, None, None, "Pending"),
        (11, 9, 1, d, d, None, None, "Pending"),                 # unknown member
        (12, 1, 99, d, d, None, None, "Pending"),                # unknown book
        (13, None, None, d, d, None, None, "Returned  late"),    # status too long
    ], l_schema)
    got = {tuple(r) for r in check_constraints(books, members, loans).collect()}
    assert got == {
        ("books", "length:title", "2"), ("books", "not_null:title", "3"),
        ("books", "unique:isbn", "1"), ("books", "unique:isbn", "3"),
        ("books", "primary_key", "3"), ("books", "not_null:publication_year", "3"),
        ("members", "unique:email", "1"), ("members", "unique:email", "2"),
        ("members", "length:address", "2"), ("members", "length:membership_type", "3"),
        ("loans", "foreign_key:member_id", "11"), ("loans", "foreign_key:book_id", "12"),
        ("loans", "length:status", "13"),
    }


def _within(estimates, exact):
    assert estimates.keys() == exact.keys()
    errors = [abs(estimates[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_borrower_estimates(spark, folder):
    location = sf(folder)
    per_book = {r.book_id: r.borrowers_estimate
                for r in report_jobs.approx_distinct_borrowers_per_book(spark, location).collect()}
    _, rows = duck_rows("""SELECT book_id, count(DISTINCT member_id) FROM loans
                           WHERE book_id IS NOT NULL AND member_id IS NOT NULL GROUP BY 1""", location)
    _within(per_book, dict(rows))
    per_cat = {r.category: r.borrowers_estimate
               for r in report_jobs.approx_distinct_borrowers_per_category(spark, location).collect()}
    _, rows = duck_rows("""SELECT b.category, count(DISTINCT l.member_id) FROM loans l
                           JOIN books b ON l.book_id = b.book_id
                           WHERE l.member_id IS NOT NULL GROUP BY 1""", location)
    _within(per_cat, dict(rows))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_duration_quantiles_have_the_right_rank(spark, folder):
    location = sf(folder)
    got = {r.category: r for r in report_jobs.approx_loan_duration_quantiles(spark, location).collect()}
    _, rows = duck_rows("""SELECT b.category, date_diff('day', l.issue_date, l.return_date)
                           FROM loans l JOIN books b ON l.book_id = b.book_id
                           WHERE l.issue_date IS NOT NULL AND l.return_date IS NOT NULL
                             AND l.return_date >= l.issue_date""", location)
    by_cat = {}
    for c, days in rows:
        by_cat.setdefault(c, []).append(days)
    assert got.keys() == by_cat.keys()
    for c, values in by_cat.items():
        n = len(values)
        assert got[c].returned_loans == n
        shares = {x: sum(y <= x for y in values) / n for x in set(values)}
        for q, v in ((0.5, got[c].p50_days), (0.9, got[c].p90_days)):
            below = sum(x < v for x in values) / n
            assert v in values
            assert below - 0.01 <= q <= shares[v] + 0.01
            if any(abs(s - q) <= 0.01 for s in shares.values()):
                assert abs(shares[v] - q) <= 0.01 + 1e-12


def test_create_like_and_append_round_trip(spark, scratch):
    from shelfwise.sources.tables import append, create_like
    loans = read_table(spark, sf("odd"), "loans")
    create_like(loans, scratch, "loan_archive")
    create_like(loans.limit(5), scratch, "loan_archive")  # already there: left as it is
    assert read_written(spark, scratch, "loan_archive").isEmpty()
    part = loans.filter(F.col("transaction_id") % 7 == 0)
    append(loans, scratch, "loan_archive")
    append(part, scratch, "loan_archive")
    back = read_written(spark, scratch, "loan_archive")
    both = loans.unionByName(part)
    assert back.schema == loans.schema
    assert back.exceptAll(both).isEmpty() and both.exceptAll(back).isEmpty()


def test_read_table_keeps_declared_columns_of_partitioned_folders(spark, scratch):
    loans = read_table(spark, sf("odd"), "loans")
    (loans.withColumn("issue_year", F.year("issue_date"))
     .write.partitionBy("issue_year").parquet(f"{scratch}/loans.parquet"))
    back = read_table(spark, scratch, "loans")
    assert back.columns == loans.columns
    assert back.exceptAll(loans).isEmpty() and loans.exceptAll(back).isEmpty()
