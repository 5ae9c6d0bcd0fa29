"""Compare a Spark result with a SQL statement of the same result run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["books", "members", "loans", "loan_archive", "member_applications",
          "issue_requests", "loan_status_updates", "stock_events"]


def duck_rows(sql: str, location: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(v):
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("nan",)
    if isinstance(v, Decimal):
        return ("f", round(float(v), 6))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, location: str, ordered: bool = False) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, location)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(normalise(v) for v in r) for r in s_rows]
    d = [tuple(normalise(v) for v in r) for r in d_rows]
    if ordered:
        assert s == d
    else:
        sc, dc = Counter(s), Counter(d)
        missing = list((dc - sc).items())[:5]
        extra = list((sc - dc).items())[:5]
        assert sc == dc, f"missing from Spark {missing}; extra in Spark {extra}"
    return len(s)
