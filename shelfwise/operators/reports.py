"""Circulation reports over books, members and loans.

Each report takes DataFrames and returns one lazy DataFrame.  Loans are the
fact table and grow fastest, so every report aggregates loans *before* joining
them to a dimension: partial aggregation collapses hot keys (one course reader
is in about a tenth of all loans) before anything is shuffled, and the join then
sees one row per key.  Semi and anti joins use deduplicated key sets.

Each ``*_SQL`` constant states the report's result in plain SQL over views named
``books``, ``members`` and ``loans`` (DuckDB dialect); the tests compare the
DataFrame result with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (
    OVERDUE, PENDING, as_date, distinct_keys, month_text, returned_late)
from shelfwise.functions.ranking import (
    BROADCAST_ROWS, broadcast_if_small, count_ahead, deal, dealt_lookup, hot_keys, join_hot_keys,
    null_safe_join, parts_for, position_in_group)
from shelfwise.sources.tables import cut_lineage

BOOK_COLUMNS = ["book_id", "title", "author", "publisher", "publication_year", "isbn",
                "category", "total_copies", "available_copies", "price"]


def loan_counts(loans: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Loans rows per ``key`` value, repeats included, NULL a group of its own."""
    return loans.groupBy(key).agg(F.count(F.lit(1)).alias(out))


# --------------------------------------------------------------------------
# Lookups and filters
# --------------------------------------------------------------------------

SEARCH_BOOKS_SQL = """
SELECT * FROM books
WHERE lower(author) = lower('Wrenna Thistlewood')
  AND contains(lower(title), lower('Harbour'))
"""


def search_books(books: DataFrame, author: str = "Wrenna Thistlewood",
                 title_contains: str = "Harbour", ignore_case: bool = True) -> DataFrame:
    """Books by ``author`` whose title contains ``title_contains``.

    With ``ignore_case`` both tests fold letter case (Unicode lower case); the
    exact form pushes both predicates into the Parquet scan.
    """
    if ignore_case:
        cond = ((F.lower(F.col("author")) == F.lower(F.lit(author)))
                & F.lower(F.col("title")).contains(F.lower(F.lit(title_contains))))
    else:
        cond = (F.col("author") == F.lit(author)) & F.col("title").contains(title_contains)
    return books.filter(cond).select(*BOOK_COLUMNS)


BOOKS_ON_LOAN_SQL = """
SELECT book_id, title, total_copies, available_copies FROM books
WHERE available_copies < total_copies
"""


def books_on_loan(books: DataFrame) -> DataFrame:
    """Books with copies out now: fewer available than owned."""
    return (books.filter(F.col("available_copies") < F.col("total_copies"))
            .select("book_id", "title", "total_copies", "available_copies"))


AVAILABLE_BOOKS_SQL = """
SELECT book_id, title, category, available_copies FROM books WHERE available_copies > 0
"""


def available_books(books: DataFrame) -> DataFrame:
    """Books with at least one copy on the shelf."""
    return (books.filter(F.col("available_copies") > 0)
            .select("book_id", "title", "category", "available_copies"))


# --------------------------------------------------------------------------
# Loans joined to members and books
# --------------------------------------------------------------------------

OVERDUE_MEMBERS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, l.book_id, l.due_date
FROM loans l JOIN members m ON l.member_id = m.member_id
WHERE l.status = 'Overdue' AND l.due_date < DATE '2025-07-01'
"""


def overdue_members(members: DataFrame, loans: DataFrame,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """One row per loan marked Overdue whose due date has passed, with the member's name."""
    due = (loans.filter((F.col("status") == OVERDUE) & (F.col("due_date") < F.lit(as_date(as_of))))
           .select("member_id", "book_id", "due_date"))
    return (due.join(members.select("member_id", "first_name", "last_name"), "member_id")
            .select("member_id", "first_name", "last_name", "book_id", "due_date"))


LATE_RETURNERS_SQL = """
SELECT member_id, first_name, last_name FROM members m
WHERE EXISTS (SELECT 1 FROM loans l WHERE l.member_id = m.member_id
              AND l.return_date > l.due_date)
"""


def late_returners(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Members who returned at least one book after its due date."""
    late = distinct_keys(loans.filter(returned_late(F.col("due_date"), F.col("return_date"))),
                         "member_id")
    return (members.join(late, "member_id", "left_semi")
            .select("member_id", "first_name", "last_name"))


LOAN_DETAIL_COLUMNS = ["transaction_id", "member_id", "first_name", "last_name", "book_id",
                       "title", "category", "issue_date", "due_date", "return_date", "status"]


def _loan_details(loans: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    return (loans.select("transaction_id", "member_id", "book_id", "issue_date", "due_date",
                         "return_date", "status")
            .join(members.select("member_id", "first_name", "last_name"), "member_id")
            .join(books.select("book_id", "title", "category"), "book_id")
            .select(*LOAN_DETAIL_COLUMNS))


OVERDUE_DETAILS_SQL = """
SELECT l.transaction_id, l.member_id, m.first_name, m.last_name, l.book_id, b.title,
       b.category, l.issue_date, l.due_date, l.return_date, l.status
FROM loans l JOIN members m ON l.member_id = m.member_id
JOIN books b ON l.book_id = b.book_id
WHERE l.status = 'Overdue'
"""


def overdue_details(loans: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    """Every loan marked Overdue, with member and book details; no date test."""
    return active_loans(loans, members, books).filter(F.col("status") == OVERDUE)


ACTIVE_LOANS_SQL = """
SELECT l.transaction_id, l.member_id, m.first_name, m.last_name, l.book_id, b.title,
       b.category, l.issue_date, l.due_date, l.return_date, l.status
FROM loans l JOIN members m ON l.member_id = m.member_id
JOIN books b ON l.book_id = b.book_id
WHERE l.status IN ('Pending', 'Overdue')
"""


def active_loans(loans: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    """Loans still out (Pending or Overdue), with member and book details."""
    return _loan_details(loans.filter(F.col("status").isin(PENDING, OVERDUE)), members, books)


MEMBER_BORROWING_HISTORY_SQL = """
SELECT l.member_id, l.transaction_id, l.book_id, b.title, l.issue_date, l.due_date,
       l.return_date, l.status
FROM loans l JOIN members m ON l.member_id = m.member_id
LEFT JOIN books b ON l.book_id = b.book_id
"""


def member_borrowing_history(members: DataFrame, loans: DataFrame, books: DataFrame) -> DataFrame:
    """Every live loan of a known member, with the book title when the book is known.

    Loans of unknown members are dropped by a broadcast list of those members,
    which leaves the other loans in place; a list too long for that is not used."""
    known = distinct_keys(members, "member_id")
    lent = (loans.select("member_id", "transaction_id", "book_id", "issue_date", "due_date", "return_date", "status")
            .filter(F.col("member_id").isNotNull()))
    unknown = loan_counts(loans, "member_id").select("member_id").join(known, "member_id", "left_anti")
    if unknown.count() <= BROADCAST_ROWS:
        by_known = lent.join(F.broadcast(unknown), "member_id", "left_anti")
    else:
        by_known = join_hot_keys(lent, known, "member_id", hot_keys(loans, "member_id"), "left_semi")
    return (join_hot_keys(by_known, books.select("book_id", "title"), "book_id", hot_keys(loans, "book_id"), "left")
            .select("member_id", "transaction_id", "book_id", "title", "issue_date",
                    "due_date", "return_date", "status"))


# --------------------------------------------------------------------------
# Counts per book
# --------------------------------------------------------------------------

TOP_BOOKS_SQL = """
SELECT b.book_id, b.title, count(*) AS borrow_count
FROM loans l JOIN books b ON l.book_id = b.book_id
GROUP BY b.book_id, b.title
ORDER BY borrow_count DESC, b.book_id
LIMIT 5
"""


def top_books(books: DataFrame, loans: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most borrowed books, all statuses counted; ties by book_id."""
    return (counts_per_book(books, loans, "borrow_count").filter(F.col("borrow_count") > 0)
            .orderBy(F.col("borrow_count").desc(), F.col("book_id"))
            .limit(n)
            .select("book_id", "title", "borrow_count"))


def counts_per_book(books: DataFrame, loans: DataFrame, out: str) -> DataFrame:
    """Each book's id, title and number of loans, 0 for books never borrowed."""
    counts = loan_counts(loans, "book_id", out).filter(F.col("book_id").isNotNull())
    return (books.select("book_id", "title").join(counts, "book_id", "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("long"))))


BOOK_LOAN_COUNTS_SQL = """
SELECT b.book_id, b.title, count(l.book_id) AS transaction_count
FROM books b LEFT JOIN loans l ON l.book_id = b.book_id
GROUP BY b.book_id, b.title
ORDER BY transaction_count DESC, b.book_id
"""


def book_loan_counts(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans per book, 0 for books never borrowed, by count descending (ties by book_id)."""
    return (counts_per_book(books, loans, "transaction_count")
            .orderBy(F.col("transaction_count").desc(), F.col("book_id"))
            .select("book_id", "title", "transaction_count"))


LEAST_BORROWED_BOOKS_SQL = """
SELECT b.book_id, b.title, count(l.book_id) AS transaction_count
FROM books b LEFT JOIN loans l ON l.book_id = b.book_id
GROUP BY b.book_id, b.title
ORDER BY transaction_count, b.book_id
LIMIT 10
"""


def least_borrowed_books(books: DataFrame, loans: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` least borrowed books, never-borrowed ones counting 0; ties by book_id."""
    return (counts_per_book(books, loans, "transaction_count")
            .orderBy(F.col("transaction_count"), F.col("book_id"))
            .limit(n)
            .select("book_id", "title", "transaction_count"))


ABOVE_AVERAGE_BOOKS_SQL = """
WITH c AS (SELECT book_id, count(*) AS n FROM loans GROUP BY book_id)
SELECT b.book_id, b.title FROM books b JOIN c ON c.book_id = b.book_id
WHERE c.n > (SELECT avg(n) FROM c)
"""


def above_average_books(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Books borrowed more often than the mean loans per borrowed book_id group.

    The NULL group and unknown ids count towards the mean.  The test
    ``n * groups > total`` is exact; the two totals are scalar subqueries.
    """
    counts = loan_counts(loans, "book_id")
    totals = counts.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("total"))
    groups = totals.select("groups").scalar()
    total = totals.select("total").scalar()
    return counts_per_book(books, loans, "n").filter(F.col("n") * groups > total).select("book_id", "title")


AVAILABLE_IN_TOP_CATEGORY_SQL = """
WITH cc AS (SELECT b.category, count(*) AS n FROM loans l JOIN books b ON l.book_id = b.book_id
            GROUP BY b.category),
top AS (SELECT category FROM cc ORDER BY n DESC, category ASC NULLS LAST LIMIT 1)
SELECT b.book_id, b.title, b.category FROM books b JOIN top ON b.category = top.category
WHERE b.available_copies > 0
"""


def category_loan_counts(books: DataFrame, loans: DataFrame, out: str = "n") -> DataFrame:
    """Loans per category of their book (known books only), NULL category a group.

    Loans are counted per book first, so the join sees one row per book.
    """
    per_book = loan_counts(loans, "book_id", "_per_book").filter(F.col("book_id").isNotNull())
    return (per_book.join(books.select("book_id", "category"), "book_id")
            .groupBy("category").agg(F.sum("_per_book").alias(out)))


def available_in_top_category(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Books with stock in the category with most loans (ties: smallest name, NULL last)."""
    top = (category_loan_counts(books, loans)
           .orderBy(F.col("n").desc(), F.col("category").asc_nulls_last())
           .limit(1)
           .filter(F.col("category").isNotNull())
           .select("category"))
    return (books.filter(F.col("available_copies") > 0)
            .join(top, "category", "left_semi")
            .select("book_id", "title", "category"))


# --------------------------------------------------------------------------
# Pairs and combinations
# --------------------------------------------------------------------------

SAME_CATEGORY_PAIRS_SQL = """
WITH mc AS (
  SELECT DISTINCT l.member_id, b.category
  FROM loans l JOIN books b ON l.book_id = b.book_id
  JOIN members m ON m.member_id = l.member_id
  WHERE b.category IS NOT NULL)
SELECT a.member_id AS member1_id, ma.first_name AS member1_name,
       c.member_id AS member2_id, mb.first_name AS member2_name, a.category
FROM mc a JOIN mc c ON a.category = c.category AND a.member_id <> c.member_id
JOIN members ma ON ma.member_id = a.member_id
JOIN members mb ON mb.member_id = c.member_id
"""


def member_category_loans(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans per member_id and category of their known books, NULL category a group.

    Loans of hot books are spread over all tasks, then rows are dealt by member and
    category, those of a busy member also by parts of the books, so that neither a
    hot book nor a busy member fills one task."""
    parts = parts_for(loans)
    lent = loans.select("member_id", "book_id").filter(F.col("member_id").isNotNull() & F.col("book_id").isNotNull())
    known = dealt_lookup(books.select("book_id", "category"), books)
    cats = join_hot_keys(lent, known, "book_id", hot_keys(loans, "book_id"), parts=parts)
    n = F.count(F.lit(1))
    if parts:
        busy = F.col("member_id").isin(hot_keys(loans, "member_id"))
        cats = cats.select("member_id", "category", F.when(busy, F.pmod("book_id", F.lit(64))).alias("_part"))
        cats = deal(cats, parts, *cats.columns).groupBy(*cats.columns).agg(n.alias("_n"))
        cats, n = deal(cats, parts, "member_id"), F.sum("_n")
    return cats.groupBy("member_id", "category").agg(n.alias("loans"))


def member_categories(members: DataFrame, books: DataFrame, loans: DataFrame) -> DataFrame:
    """Distinct (member_id, category) for known members borrowing known books of a
    non-null category; members are looked up when only their few categories are left."""
    cats = member_category_loans(books, loans).filter(F.col("category").isNotNull()).select("member_id", "category")
    # an inner join, as a semi join would be moved before the steps above, where members are hot
    return cats.join(dealt_lookup(distinct_keys(members, "member_id"), members), "member_id")


#: Pairs that one task should form, as long as that takes no more than ``MOST_PAIR_TASKS`` tasks.
PAIRS_PER_TASK = 2 ** 22
MOST_PAIR_TASKS = 10_000


def same_category_pairs(members: DataFrame, books: DataFrame, loans: DataFrame,
                        block_size: int = 2048) -> DataFrame:
    """All ordered pairs of different members sharing a borrowed category.

    The output is quadratic per category and there are few categories, so a
    plain self join on category would put each category's whole pair set in
    one task.  Instead each category's borrowers are cut into ``B`` blocks
    (``B = ceil(borrowers / block_size)``) and every block meets every other one
    and itself: each left row is sent to all ``B`` right blocks, and each right
    block, held in one row as an array, to all ``B`` left blocks.  Each pair is
    produced exactly once.

    The borrowers take few bytes for the pairs they make, so the number of tasks
    follows from the pairs; by its bytes, the join could end up in a task or two.
    """
    names = members.select("member_id", "first_name")
    borrowers = cut_lineage(member_categories(members, books, loans).join(names, "member_id"))
    sizes = broadcast_if_small(borrowers.groupBy("category").agg(F.count(F.lit(1)).alias("_borrowers")))
    pairs = sizes.agg(F.sum(F.col("_borrowers") * F.col("_borrowers"))).first()[0] or 0
    tasks = min(pairs // PAIRS_PER_TASK + 1, MOST_PAIR_TASKS)

    blocks = F.ceil(F.col("_borrowers") / F.lit(block_size)).cast("int")
    placed = (borrowers.join(sizes, "category")
              .withColumn("_blocks", blocks)
              .withColumn("_block", F.pmod(F.xxhash64("member_id"), F.col("_blocks")).cast("int")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = placed.select("category", F.col("member_id").alias("member1_id"), F.col("first_name").alias("member1_name"),
                         F.col("_block").alias("_lb"), every_block.alias("_rb"))
    member2 = F.struct(F.col("member_id").alias("member2_id"), F.col("first_name").alias("member2_name"))
    right = (placed.groupBy("category", "_blocks", "_block").agg(F.collect_list(member2).alias("_members2"))
             .select("category", "_members2", every_block.alias("_lb"), F.col("_block").alias("_rb")))
    keys = ["category", "_lb", "_rb"]
    return (left.repartition(tasks, *keys).join(right.repartition(tasks, *keys).hint("shuffle_hash"), keys)
            .select("member1_id", "member1_name", F.inline("_members2"), "category")
            .filter(F.col("member1_id") != F.col("member2_id")))


CATEGORY_PAIR_COUNTS_SQL = """
WITH mc AS (
  SELECT DISTINCT l.member_id, b.category
  FROM loans l JOIN books b ON l.book_id = b.book_id
  JOIN members m ON m.member_id = l.member_id
  WHERE b.category IS NOT NULL)
SELECT category, count(*) AS borrowers, count(*) * (count(*) - 1) AS ordered_pairs
FROM mc GROUP BY category
"""


def category_pair_counts(members: DataFrame, books: DataFrame, loans: DataFrame) -> DataFrame:
    """Borrowers per category and the number of ordered member pairs they form."""
    return (member_categories(members, books, loans)
            .groupBy("category").agg(F.count(F.lit(1)).alias("borrowers"))
            .withColumn("ordered_pairs", F.col("borrowers") * (F.col("borrowers") - 1))
            .select("category", "borrowers", "ordered_pairs"))


MEMBER_BOOK_CANDIDATES_SQL = """
SELECT m.member_id, m.first_name, m.last_name, b.book_id, b.title, b.category
FROM members m CROSS JOIN books b
ORDER BY m.member_id, b.book_id
LIMIT 50
"""


def member_book_candidates(members: DataFrame, books: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` (member, book) combinations by member_id, then book_id.

    Only the first ``n`` members and first ``n`` books can take part, so each
    of the first members is paired with book positions 1..n through an
    equi-join on position; nothing larger than ``n * n`` rows is formed.
    """
    first_books = (books.orderBy("book_id").limit(n)
                   .withColumn("_pos", F.row_number().over(Window.orderBy("book_id"))))
    first_members = (members.orderBy("member_id").limit(n)
                     .withColumn("_pos", F.explode(F.sequence(F.lit(1), F.lit(n)))))
    return (first_members.join(first_books.select("_pos", "book_id", "title", "category"), "_pos")
            .orderBy("member_id", "book_id")
            .limit(n)
            .select("member_id", "first_name", "last_name", "book_id", "title", "category"))


# --------------------------------------------------------------------------
# Counts and totals per member
# --------------------------------------------------------------------------

MEMBER_LOAN_COUNTS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(l.member_id) AS loan_count
FROM members m LEFT JOIN loans l ON l.member_id = m.member_id
GROUP BY m.member_id, m.first_name, m.last_name
"""


def _counts_per_member(members: DataFrame, loans: DataFrame, out: str) -> DataFrame:
    counts = loan_counts(loans, "member_id", out).filter(F.col("member_id").isNotNull())
    return (members.join(counts, "member_id", "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("long"))))


def member_loan_counts(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans per member, 0 for members who never borrowed."""
    return (_counts_per_member(members, loans, "loan_count")
            .select("member_id", "first_name", "last_name", "loan_count"))


def member_fine_totals(loans: DataFrame) -> DataFrame:
    """Stored fine total per member_id over the loans rows (NULL fines ignored)."""
    return (loans.filter(F.col("member_id").isNotNull())
            .groupBy("member_id").agg(F.sum("fine_amount").alias("total_fine")))


MEMBERS_WITH_FINES_SQL = """
SELECT m.member_id, m.first_name, m.last_name,
       CAST(sum(l.fine_amount) AS DECIMAL(16,2)) AS total_fine
FROM members m JOIN loans l ON l.member_id = m.member_id
GROUP BY m.member_id, m.first_name, m.last_name
HAVING sum(l.fine_amount) > 0
"""


def members_with_fines(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Members whose stored fines add up to more than zero."""
    totals = member_fine_totals(loans).filter(F.col("total_fine") > 0)
    return (totals.join(members.select("member_id", "first_name", "last_name"), "member_id")
            .select("member_id", "first_name", "last_name", "total_fine"))


HIGH_FINE_MEMBERS_SQL = """
WITH t AS (
  SELECT m.member_id, m.first_name, m.last_name, m.membership_type,
         sum(l.fine_amount) AS total_fine
  FROM members m JOIN loans l ON l.member_id = m.member_id
  GROUP BY m.member_id, m.first_name, m.last_name, m.membership_type),
a AS (SELECT membership_type, sum(total_fine) AS s, count(total_fine) AS c
      FROM t GROUP BY membership_type)
SELECT t.member_id, t.first_name, t.last_name, CAST(t.total_fine AS DECIMAL(16,2)) AS total_fine
FROM t JOIN a ON t.membership_type = a.membership_type
WHERE t.total_fine * a.c > a.s
"""


def high_fine_members(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Members whose fine total is strictly above their membership type's mean total.

    Totals per member are aggregated first; the per-type sums are a table with
    one row per type, joined back (types compare exactly; a NULL type never
    matches).  ``total * count > sum`` keeps the comparison exact.
    """
    totals = (member_fine_totals(loans)
              .join(members.select("member_id", "first_name", "last_name", "membership_type"),
                    "member_id"))
    per_type = (totals.groupBy("membership_type")
                .agg(F.sum("total_fine").alias("_sum"), F.count("total_fine").alias("_cnt")))
    return (totals.join(per_type, "membership_type")
            .filter(F.col("total_fine") * F.col("_cnt") > F.col("_sum"))
            .select("member_id", "first_name", "last_name", "total_fine"))


MOST_ACTIVE_MEMBERS_SQL = """
WITH c AS (SELECT member_id, count(*) AS n FROM loans GROUP BY member_id)
SELECT m.member_id, m.first_name, m.last_name, c.n AS txn_count
FROM members m JOIN c ON c.member_id = m.member_id
WHERE c.n = (SELECT max(n) FROM c)
"""


def _members_at_count(members: DataFrame, counts: DataFrame, level) -> DataFrame:
    return (counts.filter(F.col("n") == level)
            .join(members.select("member_id", "first_name", "last_name"), "member_id")
            .select("member_id", "first_name", "last_name", F.col("n").alias("txn_count")))


def most_active_members(members: DataFrame, loans: DataFrame) -> DataFrame:
    """All members at the highest loan count (non-member groups compete too)."""
    counts = loan_counts(loans, "member_id")
    top = counts.select(F.max("n")).scalar()
    return _members_at_count(members, counts, top)


SECOND_MOST_ACTIVE_MEMBERS_SQL = """
WITH c AS (SELECT member_id, count(*) AS n FROM loans GROUP BY member_id),
s AS (SELECT DISTINCT n FROM c ORDER BY n DESC LIMIT 1 OFFSET 1)
SELECT m.member_id, m.first_name, m.last_name, c.n AS txn_count
FROM members m JOIN c ON c.member_id = m.member_id
WHERE c.n = (SELECT n FROM s)
"""


def nth_most_active_members(members: DataFrame, loans: DataFrame, nth: int = 2) -> DataFrame:
    """All members whose loan count is the ``nth`` highest distinct count."""
    counts = loan_counts(loans, "member_id")
    level = counts.select(F.max("n")).scalar()
    for _ in range(nth - 1):
        level = counts.filter(F.col("n") < level).select(F.max("n")).scalar()
    return _members_at_count(members, counts, level)


def second_most_active_members(members: DataFrame, loans: DataFrame) -> DataFrame:
    return nth_most_active_members(members, loans, 2)


RANK_MEMBERS_SQL = """
WITH c AS (
  SELECT m.member_id, m.first_name, m.last_name, m.membership_type,
         count(l.member_id) AS borrow_count
  FROM members m LEFT JOIN loans l ON l.member_id = m.member_id
  GROUP BY m.member_id, m.first_name, m.last_name, m.membership_type)
SELECT member_id, first_name, last_name, membership_type, borrow_count,
       CAST(rank() OVER (PARTITION BY membership_type ORDER BY borrow_count DESC) AS INTEGER)
         AS rank_within_type
FROM c
"""


def rank_members(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Rank with gaps by loan count within membership type; 0-loan members included.

    rank = 1 + members of the type with a higher count, read from a
    (type, count) histogram instead of one window task per type.
    """
    counted = _counts_per_member(members, loans, "borrow_count")
    ranked = count_ahead(counted, ["membership_type"], "borrow_count")
    return ranked.select("member_id", "first_name", "last_name", "membership_type",
                         "borrow_count", (F.col("_ahead") + 1).cast("int").alias("rank_within_type"))


MEMBER_ACTIVITY_QUARTILES_SQL = """
WITH c AS (
  SELECT m.member_id, m.membership_type, count(l.member_id) AS borrow_count
  FROM members m LEFT JOIN loans l ON l.member_id = m.member_id
  GROUP BY m.member_id, m.membership_type)
SELECT member_id, membership_type, borrow_count,
       CAST(ntile(4) OVER (PARTITION BY membership_type
                           ORDER BY borrow_count DESC, member_id) AS INTEGER) AS quartile
FROM c
"""


def member_activity_quartiles(members: DataFrame, loans: DataFrame, buckets: int = 4) -> DataFrame:
    """Cut each membership type's members, by loan count descending then member_id,
    into ``buckets`` consecutive groups whose sizes differ by at most one (the
    first ``k mod buckets`` get the extra member), like SQL ``NTILE``."""
    counted = _counts_per_member(members.select("member_id", "membership_type"), loans,
                                 "borrow_count")
    placed = position_in_group(counted, ["membership_type"], "borrow_count", "member_id")
    sizes = counted.groupBy("membership_type").agg(F.count(F.lit(1)).alias("_k"))
    placed = null_safe_join(placed, sizes, ["membership_type"])
    q = F.floor(F.col("_k") / buckets)
    r = F.col("_k") % buckets
    p = F.col("_position")
    big = r * (q + 1)
    tile = F.when(p < big, F.floor(p / (q + 1)) + 1).otherwise(r + F.floor((p - big) / q) + 1)
    return placed.select("member_id", "membership_type", "borrow_count",
                         tile.cast("int").alias("quartile"))


# --------------------------------------------------------------------------
# Fines over time, shares and sequences
# --------------------------------------------------------------------------

MONTHLY_FINES_SQL = """
SELECT strftime(return_date, '%Y-%m') AS month,
       CAST(sum(fine_amount) AS DECIMAL(16,2)) AS monthly_fine,
       CAST(sum(sum(fine_amount)) OVER (ORDER BY strftime(return_date, '%Y-%m') ASC NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(26,2)) AS running_total
FROM loans WHERE fine_amount > 0
GROUP BY 1
"""


def monthly_fines(loans: DataFrame) -> DataFrame:
    """Positive stored fines per month of return, with a running total.

    Unreturned fined loans form a NULL month, which comes first.  The running
    total is a window over the monthly table, one row per month.
    """
    monthly = (loans.filter(F.col("fine_amount") > 0)
               .groupBy(month_text(F.col("return_date")).alias("month"))
               .agg(F.sum("fine_amount").alias("monthly_fine")))
    w = (Window.orderBy(F.col("month").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_total", F.sum("monthly_fine").over(w))


CATEGORY_SHARE_SQL = """
WITH bc AS (SELECT b.category, count(l.book_id) AS n
            FROM books b LEFT JOIN loans l ON l.book_id = b.book_id GROUP BY b.category),
tot AS (SELECT count(*) AS t FROM loans)
SELECT category, n AS category_transaction_count,
       CASE WHEN t = 0 THEN NULL
            ELSE CAST(((20000 * n + t) // (2 * t)) / 100.0 AS DECIMAL(5,2)) END
         AS percentage_contribution
FROM bc, tot
ORDER BY n DESC, category NULLS LAST
"""


def category_share(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Each category's loans and its percentage of all loans, rounded half up.

    The denominator counts every loans row, including those with no known
    book.  Percentages are computed in integer hundredths, so they are exact at
    any table size; NULL when there are no loans.
    """
    per_book = loan_counts(loans, "book_id", "_per_book").filter(F.col("book_id").isNotNull())
    counts = (books.select("book_id", "category").join(per_book, "book_id", "left")
              .groupBy("category")
              .agg(F.coalesce(F.sum("_per_book"), F.lit(0)).cast("long")
                   .alias("category_transaction_count")))
    total = loans.select(F.count(F.lit(1))).scalar()
    n = F.col("category_transaction_count")
    # round half up of 10000 * n / total, as floor((20000 n + total) / (2 total)),
    # in exact integer arithmetic: a - pmod(a, b) is a multiple of b.
    a = (n * 20000 + total).cast("decimal(38,0)")
    b = (total * 2).cast("decimal(38,0)")
    hundredths = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    pct = F.when(total > 0, (hundredths / 100).cast("decimal(5,2)"))
    return (counts.withColumn("percentage_contribution", pct)
            .orderBy(n.desc(), F.col("category").asc_nulls_last()))


PREVIOUS_LOAN_DATES_SQL = """
SELECT member_id, transaction_id, issue_date,
       lag(issue_date) OVER (PARTITION BY member_id
                             ORDER BY issue_date ASC NULLS FIRST, transaction_id)
         AS previous_transaction_date
FROM loans
"""


def previous_loan_dates(loans: DataFrame) -> DataFrame:
    """Each loan with the issue date of the same member's previous loan.

    Order within a member is issue_date (NULL first), then transaction_id.  A
    window over each member's loans gives it in one shuffle; only members holding
    a large part of all loans, and loans without a member, go by days instead.
    """
    base = loans.select("member_id", "transaction_id", "issue_date")
    apart = F.col("member_id").isNull() | F.col("member_id").isin(hot_keys(loans, "member_id"))
    w = Window.partitionBy("member_id").orderBy(F.col("issue_date").asc_nulls_first(), "transaction_id")
    return (base.filter(~apart).withColumn("previous_transaction_date", F.lag("issue_date").over(w))
            .unionByName(_previous_dates_by_day(base.filter(apart))))


def _previous_dates_by_day(base: DataFrame) -> DataFrame:
    """``previous_loan_dates`` for members of any number of loans.

    The previous row of any loan that is not the first of its (member, day) is a
    loan of the same day, so its previous date is its own issue date.  Only
    the first loan of each member-day needs the member's previous distinct
    day, which a window over the (member, day) table gives.  No window ever
    holds all loans of one member, so a hot account stays balanced.
    """
    days = base.groupBy("member_id", "issue_date").agg(F.min("transaction_id").alias("_first"))
    wd = Window.partitionBy("member_id").orderBy(F.col("issue_date").asc_nulls_first())
    days = days.withColumn("_prev_day", F.lag("issue_date").over(wd))
    joined = null_safe_join(base, days, ["member_id", "issue_date"])
    # Among the copies of a day's first loan, exactly one takes the previous day.
    wc = Window.partitionBy("member_id", "issue_date", "transaction_id").orderBy("transaction_id")
    firsts = (joined.filter(F.col("transaction_id").eqNullSafe(F.col("_first")))
              .withColumn("_copy", F.row_number().over(wc))
              .withColumn("previous_transaction_date",
                          F.when(F.col("_copy") == 1, F.col("_prev_day"))
                          .otherwise(F.col("issue_date"))))
    rest = (joined.filter(~F.col("transaction_id").eqNullSafe(F.col("_first")))
            .withColumn("previous_transaction_date", F.col("issue_date")))
    cols = ["member_id", "transaction_id", "issue_date", "previous_transaction_date"]
    return firsts.select(*cols).unionByName(rest.select(*cols))
