"""What the upkeep jobs write: nothing lost, reruns and repeats change nothing, and readers can skip files."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import feed, fines
from shelfwise.plans import upkeep
from shelfwise.sources.tables import load_rows, read_table

from conftest import sf

TABLES = ("books", "members", "loans", "loan_archive", "loan_status_updates")


def rows_of(df):
    return collections.Counter(map(tuple, df.collect()))


def written(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet")


def test_nightly_upkeep_splits_the_loans_and_can_run_again(spark, scratch):
    location = sf("odd")
    first = rows_of(upkeep.nightly_upkeep(spark, location, scratch))
    before = {t: rows_of(written(spark, scratch, t)) for t in ("loans", "loan_archive", "loans_quarantine", "books")}
    live = collections.Counter({r[:-1]: n for r, n in first.items() if not r[-1]})
    moved = collections.Counter({r[:-1]: n for r, n in first.items() if r[-1]})
    assert live and moved and before["loans"] == live and before["loan_archive"] == rows_of(read_table(spark, location, "loan_archive")) + moved
    distinct = rows_of(read_table(spark, location, "loans").distinct())
    assert len(first) + len(before["loans_quarantine"]) == len(distinct)
    assert not before["loans_quarantine"] - distinct
    assert before["books"] == rows_of(upkeep.apply_returns(spark, location, f"{scratch}/books"))
    assert rows_of(upkeep.nightly_upkeep(spark, location, scratch)) == first
    assert {t: rows_of(written(spark, scratch, t)) for t in before} == before


def test_merged_accounts_keep_every_loan(spark, scratch):
    location = sf("odd")
    kept = {r.member_id: r.kept_member_id for r in upkeep.merge_duplicate_members(spark, location, scratch).collect()}
    assert any(a != b for a, b in kept.items())
    for table in ("loans", "loan_archive"):
        want = collections.Counter((r[0], kept.get(r[1], r[1]), *r[2:]) for r in map(tuple, read_table(spark, location, table).collect()))
        assert rows_of(written(spark, scratch, table)) == want
    assert {r.member_id for r in written(spark, scratch, "members").collect()} == set(kept.values())
    again = upkeep.merge_duplicate_members(spark, scratch, f"{scratch}/again")
    assert again.filter("member_id <> kept_member_id").isEmpty()
    assert rows_of(written(spark, f"{scratch}/again", "loans")) == rows_of(written(spark, scratch, "loans"))


def test_standard_spellings_are_final(spark, scratch):
    location = sf("odd")
    standard = {(r.column_name, r.value): r.standard_value for r in upkeep.standardise_spellings(spark, location, scratch).collect()}
    want = collections.Counter(
        tuple(standard.get((c, v), v) if c in ("category", "author", "publisher") else v for c, v in r.asDict().items())
        for r in read_table(spark, location, "books").collect())
    assert rows_of(written(spark, scratch, "books")) == want
    again = upkeep.standardise_spellings(spark, scratch, f"{scratch}/again")
    assert again.filter("value <> standard_value").isEmpty()


def test_one_year_of_the_archive_is_read_alone(spark, scratch):
    archive = upkeep.archive_partitions(spark, sf("odd"), scratch)
    year = archive.filter("return_year = 2020")
    plan = year._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(return_year" in plan
    files = {r[0] for r in year.select(F.input_file_name()).distinct().collect()}
    assert files and all("return_year=2020/" in f for f in files)
    assert year.count() == read_table(spark, sf("odd"), "loan_archive").filter("year(return_date) = 2020").count() > 0
    fewer = archive.filter("return_year > 2015").drop("return_year")
    fewer.write.parquet(f"{scratch}/in/loan_archive.parquet")
    assert upkeep.archive_partitions(spark, f"{scratch}/in", scratch).agg(F.min("return_year")).first()[0] == 2016


def test_looked_up_ids_become_ranges_of_the_scan(spark):
    ids = spark.createDataFrame([(i,) for i in (5, 6, 7, 90, 10_000, None)], "transaction_id long")
    assert fines.key_ranges(ids, "transaction_id") == [(5, 90), (10_000, 10_000)]
    assert fines.key_ranges(ids.limit(0), "transaction_id") == []
    loans = read_table(spark, sf("sf0.001"), "loans")
    assert {str(r.fine) for r in fines.fine_lookup(loans, ids.filter("transaction_id < 0 or transaction_id = 5")).collect()} == {"0.00"}
    plan = fines.fine_lookup(loans, ids)._jdf.queryExecution().toString()
    assert "PushedFilters: [Or(" in plan


def test_status_periods_follow_the_time_of_change(spark):
    at = lambda hour: f"2025-01-01 {hour:02}:00:00"
    # made-up updates: sent late, sent twice, two at one time, and one that changes nothing
    rows = [(1, 5, None, None, "Pending", at(1)), (3, 5, None, "x", "Returned", at(9)), (4, 5, None, "Pending", "Overdue", at(4)),
            (5, 5, None, "y", "Pending", at(9)), (4, 5, None, "Pending", "Overdue", at(4)), (6, 5, None, "z", "Pending", at(11)), (7, 6, None, "A", "A", at(2))]
    found = feed.loan_status_history(load_rows(spark, "loan_status_updates", rows)).orderBy("transaction_id", "valid_from").collect()
    hour = lambda t: t and t.hour
    assert [(r.transaction_id, r.status, hour(r.valid_from), hour(r.valid_to)) for r in found] == [
        (5, None, None, 1), (5, "Pending", 1, 4), (5, "Overdue", 4, 9), (5, "Pending", 9, None), (6, "A", None, None)]
