"""Member registration from a feed of sign-up applications.

Applications are decided as if one at a time in request_seq order: one is
rejected when its member_id, email (case-insensitive) or phone is taken by an
existing member or by an earlier *accepted* application.  Rejected ones block
nothing, which makes the answer a greedy maximal independent set in the graph
of applications that share a key, taken in sequence order.

It is computed in rounds (Blelloch, Fineman and Shun, SPAA 2012): drop
applications that clash with existing members; then repeatedly accept every
application that comes first in each of its key groups among those still
undecided, and reject the undecided ones sharing a key with a newly accepted
one.  Every round settles at least the earliest undecided application, and
typically almost all of them, so few rounds are needed.  Each round's state is
checkpointed to keep the plan small.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import as_date
from shelfwise.sources.tables import cut_lineage

KEYS = ["_k_id", "_k_email", "_k_phone"]

# One application at a time in request_seq order, carrying the taken ids,
# emails and phones as lists: the plain sequential statement of the rule.
REGISTER_MEMBERS_SQL = """
WITH RECURSIVE a AS (
  SELECT row_number() OVER (ORDER BY request_seq) AS i, request_seq, member_id,
         lower(email) AS e, phone AS p
  FROM member_applications),
s(i, request_seq, accepted, ids, emails, phones) AS (
  SELECT 0, CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN),
         coalesce((SELECT list(member_id) FROM members WHERE member_id IS NOT NULL), []),
         coalesce((SELECT list(lower(email)) FROM members WHERE email IS NOT NULL), []),
         coalesce((SELECT list(phone) FROM members WHERE phone IS NOT NULL), [])
  UNION ALL
  SELECT a.i, a.request_seq, t.ok,
         CASE WHEN t.ok AND a.member_id IS NOT NULL THEN list_append(s.ids, a.member_id) ELSE s.ids END,
         CASE WHEN t.ok AND a.e IS NOT NULL THEN list_append(s.emails, a.e) ELSE s.emails END,
         CASE WHEN t.ok AND a.p IS NOT NULL THEN list_append(s.phones, a.p) ELSE s.phones END
  FROM s JOIN a ON a.i = s.i + 1,
       LATERAL (SELECT NOT (coalesce(list_contains(s.ids, a.member_id), false)
                            OR coalesce(list_contains(s.emails, a.e), false)
                            OR coalesce(list_contains(s.phones, a.p), false)) AS ok) t)
SELECT a.request_seq, a.member_id, s.accepted
FROM s JOIN a ON a.request_seq = s.request_seq
"""


def _keyed(df: DataFrame) -> DataFrame:
    return df.select(F.col("member_id").alias("_k_id"), F.lower("email").alias("_k_email"),
                     F.col("phone").alias("_k_phone"), *[c for c in df.columns])


def _clashes(candidates: DataFrame, taken: DataFrame) -> DataFrame:
    """request_seq of candidates sharing any non-null key with ``taken``."""
    parts = []
    for k in KEYS:
        keys = taken.select(k).filter(F.col(k).isNotNull()).distinct()
        parts.append(candidates.filter(F.col(k).isNotNull()).join(keys, k, "left_semi")
                     .select("request_seq"))
    return reduce(DataFrame.unionByName, parts).distinct()


def decide_applications(members: DataFrame, applications: DataFrame) -> DataFrame:
    """(request_seq, accepted) for every application.

    The earliest undecided application always settles, so the rounds end.
    """
    apps = _keyed(applications).select("request_seq", *KEYS)
    existing = _keyed(members).select(*KEYS)
    undecided = cut_lineage(apps.join(_clashes(apps, existing), "request_seq", "left_anti"))
    accepted_parts = []
    while not undecided.isEmpty():
        firsts = undecided
        for k in KEYS:
            first = (undecided.filter(F.col(k).isNotNull()).groupBy(k)
                     .agg(F.min("request_seq").alias(f"_first{k}")))
            firsts = firsts.join(first, k, "left")
        leads = reduce(lambda a, b: a & b,
                       [F.col(k).isNull() | (F.col("request_seq") == F.col(f"_first{k}"))
                        for k in KEYS])
        winners = cut_lineage(firsts.filter(leads).select("request_seq", *KEYS))
        accepted_parts.append(winners.select("request_seq"))
        rest = undecided.join(winners.select("request_seq"), "request_seq", "left_anti")
        undecided = cut_lineage(rest.join(_clashes(rest, winners), "request_seq", "left_anti"))
    accepted = (reduce(DataFrame.unionByName, accepted_parts) if accepted_parts
                else apps.select("request_seq").limit(0))
    return (apps.select("request_seq")
            .join(accepted.withColumn("accepted", F.lit(True)), "request_seq", "left")
            .select("request_seq", F.coalesce("accepted", F.lit(False)).alias("accepted")))


def register_members(members: DataFrame, applications: DataFrame,
                     as_of: dt.date | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Returns ``(new_members, outcomes)``: existing members plus accepted
    applicants dated ``as_of``, and (request_seq, member_id, accepted)."""
    decided = decide_applications(members, applications)
    outcomes = (applications.select("request_seq", "member_id")
                .join(decided, "request_seq"))
    admitted = (applications.join(decided.filter("accepted"), "request_seq", "left_semi")
                .withColumn("membership_date", F.lit(as_date(as_of)))
                .select(*members.columns))
    return members.unionByName(admitted), outcomes
