"""Streaming jobs over a feed split into files, run in two passes (a restart
from the same checkpoint with new files in between), against batch results."""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfwise.plans import upkeep as batch_jobs
from shelfwise.streaming import common, desk, feeds, members

import models
from conftest import sf

PARTS = 4


def land(source_location, table, landing, parts, key, first=0, last=None):
    """Copy the feed ``table`` into ``landing`` as ``parts`` files in ``key``
    order (plus any re-delivered rows as they come), writing parts
    ``first..last-1`` with increasing modification times."""
    t = pq.read_table(os.path.join(source_location, f"{table}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(key, "ascending")]))
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    now = time.time()
    for i in range(first, parts if last is None else last):
        path = os.path.join(landing, f"{table}-{i:04d}.parquet")
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (now + i, now + i))


def two_passes(run, source_location, table, key, landing, output):
    land(source_location, table, landing, PARTS, key, 0, 2)
    run(output)
    land(source_location, table, landing, PARTS, key, 2, PARTS)
    return run(output)


@pytest.fixture()
def dirs(scratch):
    landing, output = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    return landing, output


def test_status_ingest_exactly_once(spark, dirs):
    landing, output = dirs
    loc = sf("odd")
    got = two_passes(lambda o: feeds.ingest_status_updates(spark, landing, o, max_files_per_trigger=1),
                     loc, "loan_status_updates", "update_seq", landing, output)
    raw = pq.read_table(os.path.join(loc, "loan_status_updates.parquet")).to_pandas()
    assert got.count() == raw["update_seq"].nunique()
    assert got.select("update_seq").distinct().count() == got.count()


def test_availability_equals_batch_returns(spark, dirs, scratch):
    landing, output = dirs
    loc = sf("odd")
    got = two_passes(lambda o: feeds.availability(spark, landing, loc, o, max_files_per_trigger=1),
                     loc, "loan_status_updates", "update_seq", landing, output)
    from shelfwise.operators.stock import apply_returns, returns_per_book
    from shelfwise.sources.tables import read_table
    books = read_table(spark, loc, "books")
    feed = read_table(spark, loc, "loan_status_updates")
    expected = (apply_returns(books, feed).join(returns_per_book(feed), "book_id", "left_semi")
                .select("book_id", "available_copies"))
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert got.count() > 0


def test_daily_circulation_equals_batch_counts(spark, dirs):
    landing, output = dirs
    loc = sf("odd")
    got = two_passes(lambda o: feeds.daily_circulation(spark, landing, o, max_files_per_trigger=1),
                     loc, "stock_events", "seq", landing, output)
    import duckdb
    path = os.path.join(loc, "stock_events.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    expected = con.execute(f"""
        SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, kind, count(*) AS n
        FROM (SELECT DISTINCT * FROM read_parquet('{path}'))
        WHERE kind IN ('issue', 'return') GROUP BY 1, 2""").fetchall()
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_replay_stream_equals_model(spark, dirs):
    landing, output = dirs
    loc = sf("odd")
    got = two_passes(lambda o: desk.replay_stock(spark, landing, loc, o, max_files_per_trigger=1),
                     loc, "stock_events", "seq", landing, output)
    rows = got.collect()
    assert len(rows) == len({r.seq for r in rows})
    assert {r.seq: (r.book_id, r.granted, r.available_after) for r in rows} == models.replay_model(loc)


@pytest.mark.parametrize("job", ["replay", "issue"])
def test_streams_fold_earlier_epochs_and_repeat_a_stopped_one(spark, dirs, monkeypatch, job):
    landing, output = dirs
    loc = sf("odd")
    monkeypatch.setattr(common, "FOLD_EVERY", 2)
    if job == "replay":
        run, table, key, stopped = desk.replay_stock, "stock_events", "seq", "/replay"
        expected = models.replay_model(loc)
    else:
        run, table, key, stopped = desk.issue_books, "issue_requests", "request_seq", "/issued"
        expected, _ = models.issue_model(loc)
    land(loc, table, landing, 7, key)
    _crash_once_after(desk, monkeypatch, stopped, 4)
    with pytest.raises(Exception):
        run(spark, landing, loc, output, max_files_per_trigger=1)
    rows = run(spark, landing, loc, output, max_files_per_trigger=1).collect()
    assert len(rows) == len(expected)
    if job == "replay":
        assert {r.seq: (r.book_id, r.granted, r.available_after) for r in rows} == expected
    else:
        assert {r.request_seq: (r.reason, r.transaction_id) for r in rows} == expected


def test_earlier_epochs_are_read_from_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(common, "FOLD_EVERY", 3)
    base, schema = os.path.join(scratch, "t"), desk.CLOSING_SCHEMA
    common.init_epochs(spark, base, schema)
    for epoch in range(11):
        earlier = common.read_earlier(spark, base, schema, epoch)
        assert sorted(r.book_id for r in earlier.collect()) == list(range(epoch))
        assert len({os.path.dirname(f) for f in earlier.inputFiles()}) <= 4
        common.write_epoch(spark.createDataFrame([(epoch, 1)], schema).coalesce(1), base, epoch)


def test_issue_stream_equals_model(spark, dirs):
    landing, output = dirs
    loc = sf("odd")
    got = two_passes(lambda o: desk.issue_books(spark, landing, loc, o, max_files_per_trigger=1),
                     loc, "issue_requests", "request_seq", landing, output)
    expected, _ = models.issue_model(loc)
    rows = got.collect()
    assert len(rows) == len(expected)
    assert {r.request_seq: (r.reason, r.transaction_id) for r in rows} == expected


def test_register_stream_equals_model(spark, dirs):
    landing, output = dirs
    loc = sf("odd")
    got = two_passes(lambda o: members.register_members(spark, landing, loc, o,
                                                         max_files_per_trigger=1),
                     loc, "member_applications", "request_seq", landing, output)
    assert {r.request_seq: r.accepted for r in got.collect()} == models.register_model(loc)


def test_batch_and_stream_issue_agree_on_sf001(spark, scratch):
    loc = sf("sf0.001")
    batch = batch_jobs.issue_books(spark, loc, output=os.path.join(scratch, "b"))
    stream = desk.issue_books(spark, loc, loc, os.path.join(scratch, "s"))
    assert batch.exceptAll(stream).isEmpty() and stream.exceptAll(batch).isEmpty()


class Crash(RuntimeError):
    pass


def _crash_once_after(module, monkeypatch, folder, epoch):
    """Make ``module.write_epoch`` fail right after writing ``folder`` for
    ``epoch`` the first time, as if the driver died between two writes."""
    real = module.write_epoch
    state = {"done": False}

    def flaky(df, base, epoch_id):
        real(df, base, epoch_id)
        if not state["done"] and epoch_id == epoch and base.endswith(folder):
            state["done"] = True
            raise Crash("simulated stop between writes")

    monkeypatch.setattr(module, "write_epoch", flaky)


def test_issue_stream_survives_a_stop_between_writes(spark, dirs, monkeypatch):
    landing, output = dirs
    loc = sf("odd")
    land(loc, "issue_requests", landing, PARTS, "request_seq")
    _crash_once_after(desk, monkeypatch, "/issued", 1)
    with pytest.raises(Exception):
        desk.issue_books(spark, landing, loc, output, max_files_per_trigger=1)
    got = desk.issue_books(spark, landing, loc, output, max_files_per_trigger=1)
    expected, _ = models.issue_model(loc)
    rows = got.collect()
    assert len(rows) == len(expected)
    assert {r.request_seq: (r.reason, r.transaction_id) for r in rows} == expected


def test_register_stream_survives_a_stop_between_writes(spark, dirs, monkeypatch):
    landing, output = dirs
    loc = sf("odd")
    land(loc, "member_applications", landing, PARTS, "request_seq")
    _crash_once_after(members, monkeypatch, "/members", 2)
    with pytest.raises(Exception):
        members.register_members(spark, landing, loc, output, max_files_per_trigger=1)
    got = members.register_members(spark, landing, loc, output, max_files_per_trigger=1)
    rows = got.collect()
    assert len(rows) == len({r.request_seq for r in rows})
    assert {r.request_seq: r.accepted for r in rows} == models.register_model(loc)
