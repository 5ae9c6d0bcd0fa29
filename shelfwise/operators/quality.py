"""Data-quality checks: declared-rule violations, snapshot cleaning, stock drift.

Constraints that a database would enforce on write are checked here as
set-at-a-time queries: duplicate keys by aggregation, foreign keys by anti
joins against deduplicated key sets, and row rules in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import distinct_keys
from shelfwise.functions.ranking import (
    ROWS_PER_TASK, broadcast_if_small, deal, dealt_lookup, hot_keys, join_hot_keys, parts_for)
from shelfwise.sources.schemas import NOT_NULL, PRIMARY_KEYS, TEXT_LIMITS

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def _violations(df: DataFrame, table: str, rule: str | F.Column, key: str) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(F.lit(table).alias("table_name"), rule_col.alias("rule"),
                     F.col(key).cast("string").alias("row_key"))


def _duplicate_key_rows(df: DataFrame, table: str, key: str) -> DataFrame:
    # nearly every row has its own key, so counting before dealing would only hold them all
    dup = deal(df.select(key), parts_for(df), key).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return _violations(dup, table, "primary_key", key)


def _shared_value_rows(df: DataFrame, table: str, key: str, col: str,
                       value: F.Column) -> DataFrame:
    """Rows whose non-null ``value`` also occurs on another row."""
    vals = df.select(key, value.alias("_v")).filter(F.col("_v").isNotNull())
    shared = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return _violations(vals.join(shared.select("_v"), "_v", "left_semi"), table,
                       f"unique:{col}", key)


def _row_rules(df: DataFrame, table: str, key: str) -> DataFrame:
    """not-null and length rules in one pass: an array of broken rules per row."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL[table]]
    checks += [F.when(F.char_length(c) > limit, F.lit(f"length:{c}"))
               for c, limit in TEXT_LIMITS[table].items()]
    broken = df.select(key, F.explode(F.array_compact(F.array(*checks))).alias("_rule"))
    return _violations(broken, table, F.col("_rule"), key)


def _orphans(loans: DataFrame, parent: DataFrame, col: str) -> DataFrame:
    """Loans whose non-null ``col`` is absent from ``parent``; each key is looked up once, however many loans hold it."""
    known = dealt_lookup(distinct_keys(parent, col), parent)
    held = deal(distinct_keys(loans, col), parts_for(loans), col)
    missing = broadcast_if_small(held.join(known, col, "left_anti"), ROWS_PER_TASK)
    return _violations(loans.select("transaction_id", col).join(missing, col, "left_semi"), "loans",
                       f"foreign_key:{col}", "transaction_id")


CHECK_CONSTRAINTS_SQL = """
WITH v AS (
  SELECT 'books' AS table_name, 'primary_key' AS rule, CAST(book_id AS VARCHAR) AS row_key
    FROM books GROUP BY book_id HAVING count(*) > 1
  UNION ALL SELECT 'members', 'primary_key', CAST(member_id AS VARCHAR)
    FROM members GROUP BY member_id HAVING count(*) > 1
  UNION ALL SELECT 'loans', 'primary_key', CAST(transaction_id AS VARCHAR)
    FROM loans GROUP BY transaction_id HAVING count(*) > 1
  UNION ALL SELECT 'books', 'not_null:title', CAST(book_id AS VARCHAR) FROM books WHERE title IS NULL
  UNION ALL SELECT 'books', 'not_null:publication_year', CAST(book_id AS VARCHAR)
    FROM books WHERE publication_year IS NULL
  UNION ALL SELECT 'books', 'unique:isbn', CAST(book_id AS VARCHAR) FROM books
    WHERE isbn IN (SELECT isbn FROM books WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1)
  UNION ALL SELECT 'members', 'unique:email', CAST(member_id AS VARCHAR) FROM members
    WHERE lower(email) IN (SELECT lower(email) FROM members WHERE email IS NOT NULL
                           GROUP BY lower(email) HAVING count(*) > 1)
  UNION ALL SELECT 'books', 'length:' || c, CAST(book_id AS VARCHAR) FROM (
    SELECT book_id, unnest(['title', 'author', 'publisher', 'isbn', 'category']) AS c,
           unnest([length(title), length(author), length(publisher), length(isbn),
                   length(category)]) AS len FROM books) WHERE len > 25
  UNION ALL SELECT 'members', 'length:' || c, CAST(member_id AS VARCHAR) FROM (
    SELECT member_id,
           unnest(['first_name', 'last_name', 'email', 'phone', 'address', 'membership_type']) AS c,
           unnest([length(first_name), length(last_name), length(email), length(phone),
                   length(address), length(membership_type)]) AS len,
           unnest([25, 25, 25, 25, 50, 10]) AS lim FROM members) WHERE len > lim
  UNION ALL SELECT 'loans', 'length:status', CAST(transaction_id AS VARCHAR)
    FROM loans WHERE length(status) > 10
  UNION ALL SELECT 'loans', 'foreign_key:member_id', CAST(transaction_id AS VARCHAR) FROM loans l
    WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = l.member_id)
  UNION ALL SELECT 'loans', 'foreign_key:book_id', CAST(transaction_id AS VARCHAR) FROM loans l
    WHERE book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = l.book_id))
SELECT DISTINCT table_name, rule, row_key FROM v
"""


def check_constraints(books: DataFrame, members: DataFrame, loans: DataFrame) -> DataFrame:
    """Every (table_name, rule, row_key) that breaks a declared rule.

    Rules: primary_key, not_null:COL, unique:isbn (exact), unique:email (case
    folded, untrimmed), length:COL (characters), foreign_key:member_id and
    foreign_key:book_id.  NULL passes unique, length and foreign-key rules.
    The tables are only read.
    """
    tables = {"books": books, "members": members, "loans": loans}
    parts = [_duplicate_key_rows(df, t, PRIMARY_KEYS[t]) for t, df in tables.items()]
    parts += [_row_rules(df, t, PRIMARY_KEYS[t]) for t, df in tables.items()]
    parts += [_shared_value_rows(books, "books", "book_id", "isbn", F.col("isbn")),
              _shared_value_rows(members, "members", "member_id", "email", F.lower("email")),
              _orphans(loans, members, "member_id"),
              _orphans(loans, books, "book_id")]
    return reduce(DataFrame.unionByName, parts).distinct()


INGEST_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM loans),
k AS (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (transaction_id)
WHERE (d.member_id IS NULL OR d.member_id IN (SELECT member_id FROM members))
  AND (d.book_id IS NULL OR d.book_id IN (SELECT book_id FROM books))
"""


def triage_loans(loans: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct raw loans rows, each with ``reason``: NULL for clean rows, else
    'conflicting_versions', 'orphan_member' or 'orphan_book' (first match)."""
    rows = loans.distinct()
    versions = rows.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_versions"))
    known_members = distinct_keys(members, "member_id").withColumn("_member_ok", F.lit(True))
    known_books = distinct_keys(books, "book_id").withColumn("_book_ok", F.lit(True))
    tagged = join_hot_keys(rows.join(versions, "transaction_id"), known_members, "member_id",
                           hot_keys(loans, "member_id"), "left")
    tagged = join_hot_keys(tagged, known_books, "book_id", hot_keys(loans, "book_id"), "left")
    reason = (F.when(F.col("_versions") > 1, F.lit("conflicting_versions"))
              .when(F.col("member_id").isNotNull() & F.col("_member_ok").isNull(),
                    F.lit("orphan_member"))
              .when(F.col("book_id").isNotNull() & F.col("_book_ok").isNull(),
                    F.lit("orphan_book")))
    return tagged.select(*loans.columns, reason.alias("reason"))


STOCK_RECONCILIATION_SQL = """
WITH o AS (SELECT book_id, count(DISTINCT transaction_id) AS open_loans
           FROM loans WHERE return_date IS NULL GROUP BY book_id)
SELECT b.book_id, b.total_copies, b.available_copies, coalesce(o.open_loans, 0) AS open_loans,
       b.total_copies - coalesce(o.open_loans, 0) AS expected_available
FROM books b LEFT JOIN o ON o.book_id = b.book_id
WHERE b.total_copies IS NOT NULL AND b.available_copies IS NOT NULL
  AND b.available_copies <> b.total_copies - coalesce(o.open_loans, 0)
"""


def stock_reconciliation(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Books whose stored available count differs from copies owned minus open loans.

    Open loans are distinct transaction ids per book, counted in two
    aggregation steps so that each step combines map-side.
    """
    open_ids = distinct_keys(loans.filter(F.col("return_date").isNull()),
                             "book_id", "transaction_id")
    open_loans = open_ids.groupBy("book_id").agg(F.count(F.lit(1)).alias("open_loans"))
    return (books.filter(F.col("total_copies").isNotNull() & F.col("available_copies").isNotNull())
            .select("book_id", "total_copies", "available_copies")
            .join(open_loans, "book_id", "left")
            .withColumn("open_loans", F.coalesce("open_loans", F.lit(0).cast("long")))
            .withColumn("expected_available", F.col("total_copies") - F.col("open_loans"))
            .filter(F.col("available_copies") != F.col("expected_available")))
