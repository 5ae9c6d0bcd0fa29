"""Stock keeping: returns credited back, desk replays and batch issuing.

All three keep a counter per book that moves with ordered events.  None of
them loops over rows: returns are a count per book, the replay is a prefix
scan, and issuing only needs to know which requests come first per book.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (
    ISSUE, LOAN_DAYS, MSG_COULD_NOT_ISSUE, MSG_ISSUED_PREFIX, MSG_NO_STOCK_RECORD,
    MSG_NOT_AVAILABLE, PENDING, RETURN, RETURNED, as_date, distinct_keys, one_per_key)
from shelfwise.functions.ranking import (
    dealt_lookup, hot_keys, join_hot_keys, number_in_order, parts_for, salted_top_n)
from shelfwise.operators.feed import updates
from shelfwise.sources.tables import cut_lineage

# --------------------------------------------------------------------------
# Returns
# --------------------------------------------------------------------------


def is_return() -> F.Column:
    """An update into 'Returned' from a non-null other status (exact text)."""
    return (F.col("old_status").isNotNull() & (F.col("old_status") != RETURNED)
            & (F.col("new_status") == RETURNED))


def returns_per_book(feed: DataFrame) -> DataFrame:
    """(book_id, returns): returns counted once per update_seq."""
    return (updates(feed).filter(is_return() & F.col("book_id").isNotNull())
            .groupBy("book_id").agg(F.count(F.lit(1)).alias("returns")))


APPLY_RETURNS_SQL = """
WITH r AS (
  SELECT book_id, count(*) AS n FROM (SELECT DISTINCT * FROM loan_status_updates)
  WHERE old_status IS NOT NULL AND old_status <> 'Returned' AND new_status = 'Returned'
    AND book_id IS NOT NULL
  GROUP BY book_id)
SELECT b.book_id, b.title, b.author, b.publisher, b.publication_year, b.isbn, b.category,
       b.total_copies, CAST(b.available_copies + coalesce(r.n, 0) AS INTEGER) AS available_copies,
       b.price
FROM books b LEFT JOIN r ON r.book_id = b.book_id
"""


def apply_returns(books: DataFrame, feed: DataFrame) -> DataFrame:
    """Credit one copy per return to the book named by the update; no cap at
    total_copies, NULL stock stays NULL, unknown books change nothing."""
    credited = books.join(returns_per_book(feed), "book_id", "left")
    return credited.withColumn(
        "available_copies",
        (F.col("available_copies") + F.coalesce("returns", F.lit(0))).cast("int")
    ).select(*books.columns)


# --------------------------------------------------------------------------
# Desk replay
# --------------------------------------------------------------------------


def desk_events(books: DataFrame, events: DataFrame) -> DataFrame:
    """Events taking part in a replay: one per seq, kind exactly issue or return,
    for a known book with non-null, non-negative opening stock.  Adds the
    opening stock ``_x0`` and the step ``_d`` (+1 return, -1 issue)."""
    return steps_from_opening_stock(books, one_per_key(events, "seq"))


def steps_from_opening_stock(books: DataFrame, events: DataFrame) -> DataFrame:
    """``desk_events`` of events that are known to hold each seq once."""
    opening = (books.filter(F.col("available_copies").isNotNull()
                            & (F.col("available_copies") >= 0))
               .select("book_id", F.col("available_copies").cast("long").alias("_x0")))
    return (events.filter(F.col("kind").isin(ISSUE, RETURN))
            .select("seq", "book_id", "kind")
            .join(opening, "book_id")
            .withColumn("_d", F.when(F.col("kind") == RETURN, 1).otherwise(-1).cast("long")))


REPLAY_STOCK_SQL = """
WITH e AS (
  SELECT DISTINCT u.seq, u.book_id, u.kind, CAST(b.available_copies AS BIGINT) AS x0
  FROM stock_events u JOIN books b ON b.book_id = u.book_id
  WHERE u.kind IN ('issue', 'return') AND b.available_copies >= 0),
s AS (
  SELECT *, x0 + sum(CASE WHEN kind = 'return' THEN 1 ELSE -1 END)
              OVER (PARTITION BY book_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s
  FROM e),
m AS (
  SELECT *, min(least(s, 0)) OVER (PARTITION BY book_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
              AS run_min,
            coalesce(min(least(s, 0)) OVER (PARTITION BY book_id ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev_min
  FROM s)
SELECT seq, book_id, kind = 'return' OR s >= prev_min AS granted,
       CAST(s - run_min AS INTEGER) AS available_after
FROM m
"""


def replay_stock(books: DataFrame, events: DataFrame, chunk_bits: int = 16) -> DataFrame:
    """Stock after every desk event, replayed per book in seq order.

    A return adds a copy; an issue is granted when stock is positive and then
    takes one.  With S the opening stock plus the running sum of steps, the
    stock is ``S - min(0, running min of S)`` (Lindley's recursion), and an
    issue is refused exactly when S drops below every earlier value and 0.

    Both running sums are computed in two levels: inside chunks of
    ``2**chunk_bits`` consecutive seq values, then across the chunk summaries
    of each book.  A hot book is thereby split over many tasks, and the only
    per-book window holds one row per chunk.
    """
    return replay_steps(desk_events(books, events), chunk_bits)


def replay_steps(steps: DataFrame, chunk_bits: int = 16) -> DataFrame:
    """``replay_stock`` of events that already carry opening stock and step."""
    # the join with books may have dealt the events by book alone: deal them by chunk too
    ev = (steps.withColumn("_chunk", F.shiftright("seq", chunk_bits))
          .repartition("book_id", "_chunk"))
    w_in = Window.partitionBy("book_id", "_chunk").orderBy("seq")
    ev = (ev.withColumn("_ls", F.sum("_d").over(
              w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
          .withColumn("_lm_prev", F.min("_ls").over(
              w_in.rowsBetween(Window.unboundedPreceding, -1))))
    chunks = ev.groupBy("book_id", "_chunk").agg(
        F.sum("_d").alias("_tot"), F.min("_ls").alias("_cmin"), F.max("_x0").alias("_x0"))
    w_c = Window.partitionBy("book_id").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("_off", F.col("_x0") + F.coalesce(F.sum("_tot").over(w_c), F.lit(0)))
              .withColumn("_v", F.col("_off") + F.col("_cmin"))
              .withColumn("_mprev", F.min("_v").over(w_c))
              .select("book_id", "_chunk", "_off", "_mprev"))
    ev = ev.join(chunks, ["book_id", "_chunk"])
    s = F.col("_off") + F.col("_ls")
    prev_min = F.least(F.lit(0).cast("long"), F.col("_mprev"), F.col("_off") + F.col("_lm_prev"))
    return ev.select(
        "seq", "book_id",
        ((F.col("kind") == RETURN) | (s >= prev_min)).alias("granted"),
        (s - F.least(prev_min, s)).cast("int").alias("available_after"))


# --------------------------------------------------------------------------
# Batch issuing
# --------------------------------------------------------------------------

REASON_MESSAGES = {
    "unknown_stock": MSG_NO_STOCK_RECORD,
    "unknown_book": MSG_NOT_AVAILABLE,
    "out_of_stock": MSG_NOT_AVAILABLE,
    "unknown_member": MSG_COULD_NOT_ISSUE,
}


ISSUE_BOOKS_SQL = """
WITH r AS (
  SELECT q.request_seq, q.book_id, b.book_id IS NOT NULL AS book_ok,
         b.available_copies AS stock, q.member_id IS NULL OR m.member_id IS NOT NULL AS member_ok
  FROM issue_requests q LEFT JOIN books b ON b.book_id = q.book_id
  LEFT JOIN (SELECT DISTINCT member_id FROM members) m ON m.member_id = q.member_id),
k AS (
  SELECT *, coalesce(count(*) FILTER (WHERE book_ok AND stock > 0 AND member_ok)
              OVER (PARTITION BY book_id ORDER BY request_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM r),
d AS (
  SELECT request_seq,
         CASE WHEN NOT book_ok THEN 'unknown_book'
              WHEN stock IS NULL THEN 'unknown_stock'
              WHEN stock <= 0 OR earlier >= stock THEN 'out_of_stock'
              WHEN NOT member_ok THEN 'unknown_member'
              ELSE 'issued' END AS reason
  FROM k),
n AS (
  SELECT request_seq, (SELECT coalesce(max(transaction_id), 0) FROM loans)
                      + row_number() OVER (ORDER BY request_seq) AS tid
  FROM d WHERE reason = 'issued')
SELECT d.request_seq, d.reason,
       CASE d.reason WHEN 'issued' THEN 'Book issued successfully. Transaction ID: ' || CAST(n.tid AS VARCHAR)
                     WHEN 'unknown_stock' THEN 'Error: Book does not exist.'
                     WHEN 'unknown_member' THEN 'Error: Could not issue book.'
                     ELSE 'Error: Book not available for issuing.' END AS message,
       CAST(n.tid AS BIGINT) AS transaction_id
FROM d LEFT JOIN n USING (request_seq)
"""


def classify_requests(books: DataFrame, members: DataFrame, requests: DataFrame,
                      stock: DataFrame | None = None) -> DataFrame:
    """Decide borrow requests as if one at a time in request_seq order.

    ``stock`` optionally overrides the opening stock per book (book_id,
    available_copies), as the streaming job does between batches.

    Adds ``reason``.  A request with a known book, a known (or NULL) member
    and positive stock is *eligible*; a book's eligible requests are granted
    in order until its stock is used up, and failed requests use nothing.  So
    only the first ``stock`` eligible requests of each book matter: they are
    found with a salted top-n (the limit differs per book), and every request
    is then judged against its book's last grant.
    """
    opening = (stock if stock is not None else books.select("book_id", "available_copies"))
    opening = opening.select("book_id", F.col("available_copies").alias("_stock"),
                             F.lit(True).alias("_book_ok"))
    opening = dealt_lookup(opening, books)
    known = dealt_lookup(distinct_keys(members, "member_id").withColumn("_member_ok", F.lit(True)), members)
    parts, hot = parts_for(requests), hot_keys(requests, "book_id")
    req = join_hot_keys(requests.select("request_seq", "member_id", "book_id"), opening, "book_id", hot, "left", parts)
    req = join_hot_keys(req, known, "member_id", hot_keys(requests, "member_id"), "left", parts)
    member_ok = F.col("member_id").isNull() | F.col("_member_ok").isNotNull()
    eligible = req.filter(F.col("_book_ok").isNotNull() & (F.col("_stock") > 0) & member_ok)
    grants = salted_top_n(eligible, ["book_id"], [F.col("request_seq")], F.col("_stock"),
                          salt_from=["request_seq"])
    last = grants.groupBy("book_id").agg(F.count(F.lit(1)).alias("_granted"),
                                         F.max("request_seq").alias("_last_grant"),
                                         F.max("_stock").alias("_s"))
    req = join_hot_keys(req, dealt_lookup(cut_lineage(last), books), "book_id", hot, "left", parts)
    used_up = (F.col("_granted") == F.col("_s")) & (F.col("request_seq") > F.col("_last_grant"))
    reason = (F.when(F.col("book_id").isNull() | F.col("_book_ok").isNull(), F.lit("unknown_book"))
              .when(F.col("_stock").isNull(), F.lit("unknown_stock"))
              .when((F.col("_stock") <= 0) | F.coalesce(used_up, F.lit(False)), F.lit("out_of_stock"))
              .when(~member_ok, F.lit("unknown_member"))
              .otherwise(F.lit("issued")))
    return req.select("request_seq", "member_id", "book_id", reason.alias("reason"))


def number_issues(decided: DataFrame, first_id: F.Column | int) -> DataFrame:
    """Give issued requests consecutive transaction ids from ``first_id`` in
    request_seq order; others get NULL.  Adds ``transaction_id``, ``message``."""
    issued = number_in_order(decided.filter(F.col("reason") == "issued"), "request_seq")
    ids = issued.select("request_seq",
                        (F.col("_ordinal") + F.lit(first_id) - 1).cast("long").alias("transaction_id"))
    out = decided.join(ids, "request_seq", "left")
    msg = F.when(F.col("reason") == "issued",
                 F.concat(F.lit(MSG_ISSUED_PREFIX), F.col("transaction_id").cast("string")))
    for reason, text in REASON_MESSAGES.items():
        msg = msg.when(F.col("reason") == reason, F.lit(text))
    return out.withColumn("message", msg)


def new_loans(outcomes: DataFrame, as_of: dt.date, loan_days: int = LOAN_DAYS) -> DataFrame:
    """The loan rows created by issued requests."""
    return (outcomes.filter(F.col("reason") == "issued")
            .select("transaction_id", "member_id", "book_id",
                    F.lit(as_of).alias("issue_date"),
                    F.date_add(F.lit(as_of), loan_days).alias("due_date"),
                    F.lit(None).cast("date").alias("return_date"),
                    F.lit(0).cast("decimal(6,2)").alias("fine_amount"),
                    F.lit(PENDING).alias("status")))


def lower_stock(books: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Books with stock lowered by one per issued request."""
    issued = (outcomes.filter(F.col("reason") == "issued")
              .groupBy("book_id").agg(F.count(F.lit(1)).alias("_issued")))
    return (books.join(issued, "book_id", "left")
            .withColumn("available_copies",
                        (F.col("available_copies") - F.coalesce("_issued", F.lit(0))).cast("int"))
            .select(*books.columns))


def issue_books(books: DataFrame, members: DataFrame, loans: DataFrame, requests: DataFrame,
                as_of: dt.date | str | None = None, loan_days: int = LOAN_DAYS,
                id_floor: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide a batch of borrow requests in request_seq order.

    Returns ``(outcomes, new_loan_rows, books_after)``.  Outcomes have
    request_seq, reason, message and transaction_id: issued requests are
    numbered after the largest live transaction_id (or ``id_floor`` when
    larger, so that archived ids are not reused).
    """
    today = as_date(as_of)
    top = loans.select(F.coalesce(F.max("transaction_id"), F.lit(0))).scalar()
    if id_floor is not None:
        top = F.greatest(top, F.lit(id_floor))
    decided = number_issues(classify_requests(books, members, requests), top + 1)
    outcomes = decided.select("request_seq", "reason", "message", "transaction_id")
    return outcomes, new_loans(decided, today, loan_days), lower_stock(books, decided)


