"""On large tables, tasks hold no more rows than on small ones, and results stay the same."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import ranking
from shelfwise.operators import quality as Q
from shelfwise.operators import reports as R
from shelfwise.operators import stock as ST


@pytest.fixture()
def small_tasks(monkeypatch):
    """Tables of a few thousand rows count as large."""
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 100)


def library(spark, loans=4_000):
    """Loans of 700 members and 500 books, a third of them of one book; some members and books are unknown."""
    books = spark.range(490).select(F.col("id").alias("book_id"), F.concat(F.lit("c"), F.col("id") % 7).alias("category"))
    members = spark.range(680).select(F.col("id").alias("member_id"))
    rows = spark.range(loans).select(
        F.col("id").alias("transaction_id"), F.pmod(F.xxhash64("id"), F.lit(700)).alias("member_id"),
        F.when(F.col("id") % 3 == 0, 5).otherwise(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(500))).alias("book_id"))
    return books, members, rows


def most_rows_in_a_task(df):
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_member_categories_are_spread_over_tasks(spark, small_tasks):
    books, members, loans = library(spark)
    found = R.member_categories(members, books, loans)
    want = loans.join(books, "book_id").join(members, "member_id").select("member_id", "category").distinct()
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want.collect()))
    assert most_rows_in_a_task(found) < 250


def test_member_pairs_are_formed_by_many_tasks(spark):
    """Few borrowers make many pairs: 5,000 of one book make 25 million, too many for one task."""
    members = spark.range(5_000).select(F.col("id").alias("member_id"), F.concat(F.lit("n"), F.col("id") % 9).alias("first_name"))
    books = spark.createDataFrame([(1, "Nature")], "book_id long, category string")
    loans = members.select("member_id", F.lit(1).cast("long").alias("book_id"))
    found = R.same_category_pairs(members, books, loans)
    rows = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 5_000 * 4_999
    assert max(rows) < sum(rows) / 2


def test_requests_are_decided_without_broadcasting_large_tables(spark, small_tasks):
    books, members, loans = library(spark)
    books = books.withColumn("available_copies", F.when(F.col("book_id") % 5 > 0, F.col("book_id") % 4).cast("int"))
    requests = loans.withColumnRenamed("transaction_id", "request_seq")
    decided = ST.classify_requests(books, members, requests)
    stock = {r.book_id: r.available_copies for r in books.collect()}
    for r in sorted(decided.collect(), key=lambda r: r.request_seq):
        left = stock.get(r.book_id)
        want = ("unknown_book" if r.book_id not in stock else "unknown_stock" if left is None else
                "out_of_stock" if left <= 0 else "unknown_member" if r.member_id >= 680 else "issued")
        assert r.reason == want
        if want == "issued":
            stock[r.book_id] -= 1
    plan = decided._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=merge)" in plan


def test_missing_keys_are_looked_up_once(spark, small_tasks):
    """Tasks get keys, not the loans that hold them, and every orphan is still listed."""
    books, members, loans = library(spark)
    for parent, key in ((books, "book_id"), (members, "member_id")):
        found = Q._orphans(loans, parent, key)
        want = loans.join(parent, key, "left_anti").select(F.col("transaction_id").cast("string"))
        assert Counter(r.row_key for r in found.collect()) == Counter(r[0] for r in want.collect())
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
