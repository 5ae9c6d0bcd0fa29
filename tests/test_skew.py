"""Reports stay right when one key holds a third of all loans.

The skewed tables are derived with Spark from the sf0.01 tables: half as many
extra loans again are added, all pointing at the most borrowed book (or the
most active member), so that key holds about a third of all rows.
"""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.functions.ranking import hot_keys, join_hot_keys
from shelfwise.operators import history as H
from shelfwise.operators import reports as R
from shelfwise.operators import stock as ST
from shelfwise.plans import reports as jobs
from shelfwise.sources.tables import read_table, write_table

from conftest import sf
from sql_check import normalise


@pytest.fixture(scope="module", params=["book_id", "member_id"])
def skewed(spark, request, tmp_path_factory):
    key = request.param
    src = sf("sf0.01")
    out = str(tmp_path_factory.mktemp(f"skew-{key}"))
    loans = read_table(spark, src, "loans")
    hot = loans.groupBy(key).count().filter(F.col(key).isNotNull()) \
        .orderBy(F.desc("count"), key).first()[key]
    top = loans.agg(F.max("transaction_id")).first()[0]
    extra = (loans.sample(fraction=0.5, seed=7)
             .withColumn("transaction_id", F.col("transaction_id") + F.lit(top))
             .withColumn(key, F.lit(hot).cast("long")))
    write_table(loans.unionByName(extra), out, "loans")
    for t in ("books", "members", "loan_archive", "issue_requests", "stock_events"):
        write_table(read_table(spark, src, t), out, t)
    share = (read_table(spark, out, "loans").filter(F.col(key) == hot).count()
             / read_table(spark, out, "loans").count())
    assert share > 0.3
    return out


CASES = [
    ("top_books", R.TOP_BOOKS_SQL, True),
    ("book_loan_counts", R.BOOK_LOAN_COUNTS_SQL, True),
    ("rank_members", R.RANK_MEMBERS_SQL, False),
    ("member_activity_quartiles", R.MEMBER_ACTIVITY_QUARTILES_SQL, False),
    ("previous_loan_dates", R.PREVIOUS_LOAN_DATES_SQL, False),
    ("category_pair_counts", R.CATEGORY_PAIR_COUNTS_SQL, False),
    ("high_fine_members", R.HIGH_FINE_MEMBERS_SQL, False),
    ("category_share", R.CATEGORY_SHARE_SQL, True),
    ("top_books_per_year", H.TOP_BOOKS_PER_YEAR_SQL, False),
    ("member_borrowing_history", R.MEMBER_BORROWING_HISTORY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_reports_on_skewed_loans(spark, skewed, name, sql, ordered):
    df = getattr(jobs, name)(spark, skewed)
    con = duckdb.connect()
    for t in ("books", "members", "loans", "loan_archive"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{skewed}/{t}.parquet/*.parquet')")
    want = [tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()]
    got = [tuple(normalise(v) for v in r) for r in df.collect()]
    assert (got == want) if ordered else (Counter(got) == Counter(want))


def test_replay_on_a_hot_book(spark, tmp_path):
    """A third of all desk events on one book, replayed in many chunks."""
    src = sf("sf0.01")
    books = read_table(spark, src, "books")
    events = read_table(spark, src, "stock_events")
    hot = events.groupBy("book_id").count().orderBy(F.desc("count")).first().book_id
    extra = (events.sample(fraction=0.5, seed=3)
             .withColumn("seq", F.col("seq") * 3 + 1).withColumn("book_id", F.lit(hot).cast("long")))
    skewed = events.withColumn("seq", F.col("seq") * 3).unionByName(extra)
    a = {r.seq: tuple(r) for r in ST.replay_stock(books, skewed, chunk_bits=4).collect()}
    b = {r.seq: tuple(r) for r in ST.replay_stock(books, skewed, chunk_bits=40).collect()}
    assert a == b and len(a) > 0


def test_hot_keys_are_joined_without_one_large_task(spark):
    """Half of the rows hold one key and a quarter none; every task still gets its part."""
    facts = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 4 == 1, F.col("id")).alias("k"))
    lookup = spark.range(10_000).select(F.col("id").alias("k"), (F.col("id") * 3).alias("v"))
    hot = hot_keys(facts, "k")
    assert hot == [7]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for how in ("inner", "left", "left_semi"):
            found, plain = join_hot_keys(facts, lookup, "k", hot, how), facts.join(lookup, "k", how)
            assert Counter(map(tuple, found.collect())) == Counter(map(tuple, plain.select(*found.columns).collect()))
        shares = join_hot_keys(facts, lookup, "k", hot, "left").groupBy(F.spark_partition_id()).count().collect()
        assert len(shares) == 8 and max(r["count"] for r in shares) < 0.15 * 20_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
