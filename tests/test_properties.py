"""Property tests: random small inputs (all made up) against sequential models."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators import registration as REG
from shelfwise.operators import stock as ST
from shelfwise.operators.fines import recompute_fines
from shelfwise.sources.tables import load_rows

D = dt.date(2000, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

stocks = st.lists(st.one_of(st.none(), st.integers(-1, 3)), min_size=1, max_size=4)


def _books(spark, stock):
    return load_rows(spark, "books", [(i + 1, f"t{i}", None, None, D, None, None, 3, s, None)
                                      for i, s in enumerate(stock)])


@SETTINGS
@given(stock=stocks, events=st.lists(st.tuples(st.integers(0, 5), st.sampled_from(
    ["issue", "return", "Issue", None])), max_size=40), bits=st.integers(0, 3))
def test_replay_equals_loop(spark, stock, events, bits):
    books = _books(spark, stock)
    rows = [(seq, b, kind, None) for seq, (b, kind) in enumerate(events)]
    rows += rows[:3]  # re-deliveries
    ev = spark.createDataFrame(rows, "seq long, book_id long, kind string, event_time timestamp")
    got = {r.seq: (r.book_id, r.granted, r.available_after)
           for r in ST.replay_stock(books, ev, chunk_bits=bits).collect()}
    cur = {i + 1: s for i, s in enumerate(stock) if s is not None and s >= 0}
    want = {}
    for seq, (b, kind) in enumerate(events):
        if kind not in ("issue", "return") or b not in cur:
            continue
        if kind == "return":
            cur[b] += 1
            want[seq] = (b, True, cur[b])
        elif cur[b] > 0:
            cur[b] -= 1
            want[seq] = (b, True, cur[b])
        else:
            want[seq] = (b, False, cur[b])
    assert got == want


@SETTINGS
@given(stock=stocks, requests=st.lists(st.tuples(st.sampled_from([None, 1, 2, 9]),
                                                 st.sampled_from([None, 1, 2, 3, 4, 7])),
                                       max_size=30), top=st.sampled_from([None, 0, 41]))
def test_issue_equals_loop(spark, stock, requests, top):
    books = _books(spark, stock)
    members = load_rows(spark, "members", [(1, "a", "b", None, None, None, None, None),
                                           (2, "c", "d", None, None, None, None, None)])
    loans = load_rows(spark, "loans", [] if top is None else [(top, 1, 1, D, D, None, None, None)])
    req = spark.createDataFrame([(10 * i + 3, m, b, None) for i, (m, b) in enumerate(requests)],
                                "request_seq long, member_id long, book_id long, requested_at timestamp")
    outcomes, _, after = ST.issue_books(books, members, loans, req)
    got = {r.request_seq: (r.reason, r.transaction_id) for r in outcomes.collect()}
    cur = {i + 1: s for i, s in enumerate(stock)}
    n, base, want = 0, top or 0, {}
    for i, (m, b) in enumerate(requests):
        seq = 10 * i + 3
        if b is None or b not in cur:
            want[seq] = ("unknown_book", None)
        elif cur[b] is None:
            want[seq] = ("unknown_stock", None)
        elif cur[b] <= 0:
            want[seq] = ("out_of_stock", None)
        elif m is not None and m not in (1, 2):
            want[seq] = ("unknown_member", None)
        else:
            cur[b] -= 1
            n += 1
            want[seq] = ("issued", base + n)
    assert got == want
    assert {r.book_id: r.available_copies for r in after.collect()} == cur


keys = st.tuples(st.sampled_from([None, 1, 5, 6, 7]), st.sampled_from([None, "a@x", "A@x", "b@x"]),
                 st.sampled_from([None, "01", "02"]))


@SETTINGS
@given(apps=st.lists(keys, max_size=25))
def test_registration_equals_loop(spark, apps):
    members = load_rows(spark, "members", [(1, "m", "m", "z@x", "09", None, None, None)])
    df = spark.createDataFrame([(i * 7, mid, "f", "l", e, p, None, None, None)
                                for i, (mid, e, p) in enumerate(apps)],
                               "request_seq long, member_id long, first_name string, last_name string, "
                               "email string, phone string, address string, membership_type string, "
                               "submitted_at timestamp")
    got = {r.request_seq: r.accepted for r in REG.decide_applications(members, df).collect()}
    ids, emails, phones, want = {1}, {"z@x"}, {"09"}, {}
    for i, (mid, e, p) in enumerate(apps):
        clash = (mid is not None and mid in ids) or (e is not None and e.lower() in emails) \
            or (p is not None and p in phones)
        want[i * 7] = not clash
        if not clash:
            ids |= {mid} - {None}
            emails |= {e.lower()} if e else set()
            phones |= {p} - {None}
    assert got == want


@SETTINGS
@given(days=st.lists(st.tuples(st.integers(-5, 3000), st.sampled_from([None, "1.00", "0.00"])),
                     min_size=1, max_size=10))
def test_recompute_fines_is_idempotent(spark, days):
    rows = [(i, 1, 1, D, D, D + dt.timedelta(days=d), f, None) for i, (d, f) in enumerate(days)]
    loans = load_rows(spark, "loans", rows)
    once = recompute_fines(loans)
    twice = recompute_fines(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    for r in once.collect():
        d, f = days[r.transaction_id]
        expected = 5 * d if d > 0 else (None if f is None else float(f))
        assert (None if r.fine_amount is None else float(r.fine_amount)) == expected


loan_keys = st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.integers(1, 6),
                               st.sampled_from([None, 0, 1, 2])), max_size=25)


@SETTINGS
@given(rows=loan_keys)
def test_previous_loan_dates_equal_sort_and_lag(spark, rows):
    from shelfwise.operators.reports import previous_loan_dates
    loans = load_rows(spark, "loans", [
        (tid, member, 1, None if day is None else D + dt.timedelta(days=day), None, None, None, None)
        for member, tid, day in rows])
    got = sorted((r.member_id or 0, r.transaction_id, r.issue_date or D, r.previous_transaction_date or D)
                 for r in previous_loan_dates(loans).collect())
    want = []
    groups = {}
    for member, tid, day in rows:
        groups.setdefault(member, []).append((day, tid))
    for member, items in groups.items():
        items.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        prev = None
        for i, (day, tid) in enumerate(items):
            date = None if day is None else D + dt.timedelta(days=day)
            want.append((member or 0, tid, date or D, (prev if i else None) or D))
            prev = date
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([None, "a", "b"]), st.integers(0, 3)),
                     min_size=1, max_size=30))
def test_position_in_group_equals_sorting(spark, rows):
    from shelfwise.functions.ranking import count_ahead, position_in_group
    df = spark.createDataFrame([(i * 3 + 1, g, s) for i, (g, s) in enumerate(rows)],
                               "row_id long, grp string, score long")
    got = {r.row_id: r._position for r in
           position_in_group(df, ["grp"], "score", "row_id", block_bits=1).collect()}
    ahead = {r.row_id: r._ahead for r in count_ahead(df, ["grp"], "score").collect()}
    want, want_ahead = {}, {}
    for g in {g for g, _ in rows}:
        members = sorted(((-s, i * 3 + 1) for i, (gg, s) in enumerate(rows) if gg == g))
        for pos, (neg, rid) in enumerate(members):
            want[rid] = pos
            want_ahead[rid] = sum(1 for n2, _ in members if n2 < neg)
    assert got == want and ahead == want_ahead
