"""Order-dependent jobs against sequential Python models."""

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.expressions import MSG_ISSUED_PREFIX
from shelfwise.operators import registration as REG
from shelfwise.operators import stock as ST
from shelfwise.plans import upkeep as jobs
from shelfwise.sources.tables import read_table, read_written

import models
from conftest import sf

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_issue_books_matches_sequential_model(spark, folder, scratch):
    location = sf(folder)
    expected, stock_after = models.issue_model(location)
    got = jobs.issue_books(spark, location, output=scratch).collect()
    assert len(got) == len(expected)
    for r in got:
        reason, tid = expected[r.request_seq]
        assert (r.reason, r.transaction_id) == (reason, tid), r
        if reason == "issued":
            assert r.message == f"{MSG_ISSUED_PREFIX}{tid}"
    books = {r.book_id: r.available_copies for r in read_written(spark, scratch, "books").collect()}
    assert books == stock_after
    loans = read_written(spark, scratch, "loans")
    assert loans.count() == read_table(spark, location, "loans").count() + sum(
        1 for v in expected.values() if v[0] == "issued")
    new = loans.filter(F.col("status") == "Pending").filter(F.col("issue_date") == "2025-07-01")
    assert new.filter(F.col("due_date") != F.lit("2025-07-15").cast("date")).isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_members_matches_sequential_model(spark, folder, scratch):
    location = sf(folder)
    expected = models.register_model(location)
    got = {r.request_seq: r.accepted for r in
           jobs.register_members(spark, location, output=scratch).collect()}
    assert got == expected
    members = read_written(spark, scratch, "members")
    assert members.count() == read_table(spark, location, "members").count() + sum(expected.values())


def test_registration_only_accepted_rows_block(spark):
    # Made-up members and applications: emails and phones are invented for the test.
    members = spark.createDataFrame([(1, "a", "b", "x@y", "01", None, None, "Student")],
                                    read_table(spark, sf("odd"), "members").schema)
    apps = spark.createDataFrame(
        [(1, 10, "A", "A", "e1@z", "p1", None, "Student", None),
         (2, 11, "B", "B", "E1@z", "p2", None, "Student", None),
         (3, 12, "C", "C", "e2@z", "p2", None, "Student", None),
         (4, 13, "D", "D", None, None, None, "Student", None),
         (5, 14, "E", "E", None, None, None, "Student", None),
         (6, 15, "F", "F", "X@Y", None, None, "Student", None),
         (7, 1, "G", "G", None, None, None, "Student", None)],
        read_table(spark, sf("odd"), "member_applications").schema)
    got = {r.request_seq: r.accepted for r in REG.decide_applications(members, apps).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: True, 6: False, 7: False}


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_stock_matches_sequential_model(spark, folder):
    location = sf(folder)
    expected = models.replay_model(location)
    got = {r.seq: (r.book_id, r.granted, r.available_after)
           for r in jobs.replay_stock(spark, location).collect()}
    assert got == expected


@pytest.mark.parametrize("bits", [0, 3, 40])
def test_replay_chunking_does_not_change_answers(spark, bits):
    location = sf("odd")
    books, events = read_table(spark, location, "books"), read_table(spark, location, "stock_events")
    expected = models.replay_model(location)
    got = {r.seq: (r.book_id, r.granted, r.available_after)
           for r in ST.replay_stock(books, events, chunk_bits=bits).collect()}
    assert got == expected


def test_merge_status_updates_is_idempotent(spark, scratch):
    location = sf("odd")
    once = jobs.merge_status_updates(spark, location, output=scratch + "/a")
    feed = read_table(spark, location, "loan_status_updates")
    from shelfwise.operators import upkeep as U
    twice, _ = U.merge_status_updates(once, feed)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    rejects = read_written(spark, scratch + "/a", "loan_status_rejects")
    known = read_table(spark, location, "loans").select("transaction_id").distinct()
    assert rejects.join(known, "transaction_id").isEmpty()


def test_archive_rerun_moves_nothing(spark, scratch):
    location = sf("odd")
    archive = jobs.archive_loans(spark, location, output=scratch)
    live = read_written(spark, scratch, "loans")
    from shelfwise.operators import upkeep as U
    live2, archive2 = U.archive_loans(live, archive)
    assert live2.count() == live.count() and archive2.count() == archive.count()
    loans = read_table(spark, location, "loans")
    old = read_table(spark, location, "loan_archive")
    moved = archive.exceptAll(old)
    assert live.unionByName(moved).exceptAll(loans).isEmpty()
    assert loans.exceptAll(live.unionByName(moved)).isEmpty()


def test_archive_rerun_after_a_stop_between_writes(spark, scratch, monkeypatch):
    location = sf("odd")
    real = jobs.write_table
    state = {"stopped": False}

    def stop_after_archive(df, out, table, *args, **kw):
        path = real(df, out, table, *args, **kw)
        if table == "loan_archive" and not state["stopped"]:
            state["stopped"] = True
            raise RuntimeError("simulated stop between the two writes")
        return path

    monkeypatch.setattr(jobs, "write_table", stop_after_archive)
    with pytest.raises(RuntimeError):
        jobs.archive_loans(spark, location, output=scratch)
    archive = jobs.archive_loans(spark, location, output=scratch)
    live = read_written(spark, scratch, "loans")
    loans = read_table(spark, location, "loans")
    old = read_table(spark, location, "loan_archive")
    moved = archive.exceptAll(old)
    assert archive.count() == old.count() + moved.count()
    assert live.unionByName(moved).exceptAll(loans).isEmpty()
    assert loans.exceptAll(live.unionByName(moved)).isEmpty()
    assert moved.count() > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_members_matches_sequential_sql(spark, folder, scratch):
    from sql_check import assert_same
    location = sf(folder)
    assert_same(jobs.register_members(spark, location, output=scratch), REG.REGISTER_MEMBERS_SQL,
                location)
