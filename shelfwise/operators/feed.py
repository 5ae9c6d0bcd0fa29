"""Reports over the loan status change feed.

Feed rows equal in ``update_seq`` are re-delivered copies of one update; every
report here counts an update once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import one_per_key

DEFAULT_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def updates(feed: DataFrame) -> DataFrame:
    """One row per update."""
    return one_per_key(feed, "update_seq")


STATUS_TRANSITION_COUNTS_SQL = """
SELECT old_status, new_status, count(*) AS update_count
FROM (SELECT DISTINCT * FROM loan_status_updates)
GROUP BY old_status, new_status
"""


def status_transition_counts(feed: DataFrame) -> DataFrame:
    """Updates per (old_status, new_status), values exact and NULL its own value."""
    return (updates(feed).groupBy("old_status", "new_status")
            .agg(F.count(F.lit(1)).alias("update_count")))


LOAN_STATUS_AS_OF_SQL = """
WITH u AS (SELECT DISTINCT * FROM loan_status_updates
           WHERE changed_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY changed_at DESC, update_seq DESC) AS rn FROM u)
SELECT transaction_id, new_status AS status, changed_at FROM r WHERE rn = 1
"""


def loan_status_as_of(feed: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Each loan's status at instant ``at``: the new status of its latest update
    at or before ``at`` by changed_at, ties to the higher update_seq.

    The latest update is a ``max`` over a struct ordered (changed_at,
    update_seq), which aggregates map-side; arrival order plays no part.
    """
    if at is None:
        at = DEFAULT_AT
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    latest = (feed.filter(F.col("changed_at") <= F.lit(at))
              .groupBy("transaction_id")
              .agg(F.max(F.struct("changed_at", "update_seq", "new_status")).alias("_u")))
    return latest.select("transaction_id", F.col("_u.new_status").alias("status"),
                         F.col("_u.changed_at").alias("changed_at"))


LOAN_STATUS_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM loan_status_updates),
c AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY transaction_id, changed_at ORDER BY update_seq DESC) = 1),
s AS (SELECT transaction_id, changed_at AS valid_from, new_status AS status FROM c
      UNION ALL
      SELECT transaction_id, NULL, old_status FROM c
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at) = 1),
p AS (SELECT *, lag(status) OVER (PARTITION BY transaction_id ORDER BY valid_from NULLS FIRST) AS before FROM s),
d AS (SELECT * FROM p WHERE valid_from IS NULL OR status IS DISTINCT FROM before)
SELECT transaction_id, status, valid_from,
       lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM d
"""


def loan_status_history(feed: DataFrame) -> DataFrame:
    """One row per period a loan spent in a status: valid from ``valid_from`` up to ``valid_to``.

    Updates count in order of changed_at, of simultaneous ones the last sent.
    The first period has the status before the first update and no beginning,
    the last one no end.  Neighbouring periods differ; NULL is a status, too.
    """
    latest = (updates(feed).groupBy("transaction_id", "changed_at")
              .agg(F.max(F.struct("update_seq", "old_status", "new_status")).alias("u")))
    by_time = Window.partitionBy("transaction_id").orderBy("changed_at")
    first = F.row_number().over(by_time) == 1
    before = F.when(F.col("first"), F.col("u.old_status")).otherwise(F.col("previous"))
    period = lambda status, since: F.struct(status.alias("status"), since.alias("valid_from"))
    begun = (latest.withColumns({"first": first, "previous": F.lag("u.new_status").over(by_time)})
             .select("transaction_id", F.explode(F.array_compact(F.array(
                 F.when(F.col("first"), period(F.col("u.old_status"), F.lit(None).cast("timestamp"))),
                 F.when(~F.col("u.new_status").eqNullSafe(before), period(F.col("u.new_status"), F.col("changed_at")))))).alias("p")))
    ends = F.lead("p.valid_from").over(Window.partitionBy("transaction_id").orderBy(F.col("p.valid_from").asc_nulls_first()))
    return begun.select("transaction_id", "p.status", "p.valid_from", ends.alias("valid_to"))
