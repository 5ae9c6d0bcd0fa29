"""Fines, trends, quality, feed and upkeep jobs against their SQL statements."""

import pytest
from shelfwise.operators import registration as REG
from shelfwise.operators import stock as ST
from shelfwise.plans import reports as report_jobs
from shelfwise.plans import streams as stream_jobs
from shelfwise.plans import upkeep as upkeep_jobs
from shelfwise.streaming import feeds

from conftest import sf
from sql_check import assert_same


def test_same_category_pairs_match_sql(spark):
    location = sf("sf0.001")
    from shelfwise.operators import reports as R
    n = assert_same(report_jobs.same_category_pairs(spark, location), R.SAME_CATEGORY_PAIRS_SQL,
                    location)
    assert n > 0


def test_same_category_pairs_small_blocks(spark):
    """Many small blocks per category give the same pairs as one block."""
    from shelfwise.operators import reports as R
    from shelfwise.sources.tables import read_table
    location = sf("odd")
    members, books, loans = (read_table(spark, location, t) for t in ("members", "books", "loans"))
    a = R.same_category_pairs(members, books, loans, block_size=7)
    b = R.same_category_pairs(members, books, loans, block_size=10 ** 9)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert a.count() == b.count() > 0


SEQUENTIAL_CASES = [
    (upkeep_jobs.replay_stock, ST.REPLAY_STOCK_SQL),
    (upkeep_jobs.issue_books, ST.ISSUE_BOOKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SEQUENTIAL_CASES, ids=[c[0].__name__ for c in SEQUENTIAL_CASES])
def test_sequential_job_matches_window_sql(spark, job, sql, folder):
    location = sf(folder)
    assert_same(job(spark, location), sql, location)


STREAM_CASES = [
    (stream_jobs.stream_status_updates_ingest, feeds.STATUS_UPDATES_INGEST_SQL),
    (stream_jobs.stream_availability, feeds.AVAILABILITY_SQL),
    (stream_jobs.stream_daily_circulation, feeds.DAILY_CIRCULATION_SQL),
    (stream_jobs.stream_replay_stock, ST.REPLAY_STOCK_SQL),
    (stream_jobs.stream_issue_books, ST.ISSUE_BOOKS_SQL),
    (stream_jobs.stream_register_members, REG.REGISTER_MEMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_sql(spark, job, sql):
    location = sf("sf0.01")
    assert_same(job(spark, location), sql, location)
