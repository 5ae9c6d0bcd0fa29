"""SQL functions and hand-typed rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.expressions import computed_fine, era
from shelfwise.functions.sql import register_sql_functions
from shelfwise.sources.tables import load_rows, read_table

from conftest import sf


def test_sql_fine_and_era_equal_the_column_expressions(spark):
    register_sql_functions(spark)
    loans = read_table(spark, sf("odd"), "loans")
    loans.createOrReplaceTempView("odd_loans")
    as_of = dt.date(2025, 7, 1)
    via_sql = spark.sql("SELECT transaction_id, calculate_fine(due_date, return_date, "
                        "DATE'2025-07-01', 5.00) AS fine FROM odd_loans")
    via_df = loans.select("transaction_id",
                          computed_fine(F.col("due_date"), F.col("return_date"), as_of).alias("fine"))
    assert via_sql.exceptAll(via_df).isEmpty() and via_df.exceptAll(via_sql).isEmpty()
    books = read_table(spark, sf("odd"), "books")
    books.createOrReplaceTempView("odd_books")
    a = spark.sql("SELECT book_id, book_era(publication_year) AS e FROM odd_books")
    b = books.select("book_id", era(F.col("publication_year")).alias("e"))
    assert a.exceptAll(b).isEmpty()


def test_fine_boundaries(spark):
    register_sql_functions(spark)
    got = spark.sql("""SELECT calculate_fine(DATE'2020-01-01', DATE'2020-01-01' + 1999, NULL, 5.00),
                              calculate_fine(DATE'2020-01-01', DATE'2020-01-01' + 2000, NULL, 5.00),
                              calculate_fine(NULL, NULL, DATE'2025-07-01', 5.00),
                              calculate_fine(DATE'2025-06-01', NULL, DATE'2025-07-01', 5.00)""").first()
    assert tuple(got) == (Decimal("9995.00"), Decimal("10000.00"), Decimal("0.00"), Decimal("150.00"))


def test_load_rows_converts_text(spark):
    # Made-up loan rows typed as text.
    rows = [(1, 1, 2, "2025-05-01", "2025-05-15", None, "12.50", "Returned"),
            (2, None, None, dt.date(2025, 5, 2), None, None, Decimal("0.00"), None)]
    df = load_rows(spark, "loans", rows)
    assert df.schema == read_table(spark, sf("odd"), "loans").schema
    first = df.orderBy("transaction_id").first()
    assert first.issue_date == dt.date(2025, 5, 1) and first.fine_amount == Decimal("12.50")


def test_load_rows_rejects_bad_values(spark):
    # A made-up row with an impossible date.
    with pytest.raises(ValueError):
        load_rows(spark, "loans", [(1, 1, 2, "2025-13-45", None, None, None, "Pending")])
