"""Upkeep jobs: change the base tables and write the new versions.

Every job writes its outputs under ``output`` (by default a fresh folder in the
cluster's shared folder, see ``shelfwise.sources.tables.new_output_location``)
and never over its inputs.  A job stopped halfway can therefore simply be run
again: the inputs are unchanged, and the rerun overwrites whatever partial
outputs it finds at the same ``output``.  Outputs are written one table at a
time; a multi-table change is not atomic, so readers should switch to the new
folder only after the job returns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import FINE_RATE, RETENTION_YEARS, as_date
from shelfwise.operators import clean_up as CU
from shelfwise.operators import feed as FD
from shelfwise.operators import fines as FI
from shelfwise.operators import quality as Q
from shelfwise.operators import registration as REG
from shelfwise.operators import stock as ST
from shelfwise.operators import upkeep as U
from shelfwise.sources.schemas import WIDE_MONEY
from shelfwise.sources.tables import (
    check_file_schema, conform, cut_lineage, declared_schema, new_output_location, read_table,
    read_written, table_path, write_table)


def _out(spark: SparkSession, output: str | None, job: str) -> str:
    return output or new_output_location(spark, job)


BASE_TABLES = ("books", "members", "loans")

LOAD_LIBRARY_TABLES_SQL = """
SELECT 'books' AS table_name, count(*) AS row_count FROM books
UNION ALL SELECT 'members', count(*) FROM members
UNION ALL SELECT 'loans', count(*) FROM loans
"""

WRITE_CLUSTERED_TABLES_SQL = """
SELECT transaction_id, member_id, book_id, issue_date, due_date, return_date, fine_amount, status
FROM loans
"""


def load_library_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Read the raw books, members and loans exports with their declared
    schemas and write them, values unchanged, as the library's base tables.

    All three files are checked before anything is written, so a missing or
    mistyped column fails the job with nothing written.  Reruns replace the
    tables.  Returns (table_name, row_count) counted on the written tables.
    """
    out = _out(spark, output, "load_library_tables")
    for t in BASE_TABLES:
        check_file_schema(spark, table_path(location, t), declared_schema(t))
    for t in BASE_TABLES:
        write_table(conform(read_table(spark, location, t), t), out, t)
    counts = [read_written(spark, out, t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in BASE_TABLES]
    return reduce(DataFrame.unionByName, counts)


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Rows of books, members and loans breaking a declared rule (read-only)."""
    books, members, loans = (read_table(spark, location, t) for t in BASE_TABLES)
    return Q.check_constraints(books, members, loans)


def ingest_loans_snapshot(spark: SparkSession, location: str,
                          output: str | None = None) -> DataFrame:
    """Clean the raw loans export: write the clean live table and a quarantine
    table of (row, reason); returns the clean table as written."""
    out = _out(spark, output, "ingest_loans_snapshot")
    loans, members, books = (read_table(spark, location, t) for t in ("loans", "members", "books"))
    triaged = cut_lineage(Q.triage_loans(loans, members, books))
    write_table(triaged.filter(F.col("reason").isNull()).drop("reason"), out, "loans")
    write_table(triaged.filter(F.col("reason").isNotNull()), out, "loans_quarantine")
    return read_written(spark, out, "loans")


def recompute_fines(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Rewrite stored fines of late returns; returns the written loans table."""
    out = _out(spark, output, "recompute_fines")
    write_table(FI.recompute_fines(read_table(spark, location, "loans")), out, "loans")
    return read_written(spark, out, "loans")


def classify_eras(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Replace every book's category with its era; returns the written books."""
    out = _out(spark, output, "classify_eras")
    write_table(U.classify_eras(read_table(spark, location, "books")), out, "books")
    return read_written(spark, out, "books", declared_schema("books"))


def archive_loans(spark: SparkSession, location: str, output: str | None = None,
                  as_of=None, years: int = 2) -> DataFrame:
    """Move old returned loans into the archive; writes the new archive first,
    then the new live table, and returns the new archive."""
    out = _out(spark, output, "archive_loans")
    loans = read_table(spark, location, "loans")
    archive = read_table(spark, location, "loan_archive")
    live, new_archive = U.archive_loans(loans, archive, as_of=as_of, years=years)
    write_table(new_archive, out, "loan_archive")
    write_table(live, out, "loans")
    return read_written(spark, out, "loan_archive")


def merge_status_updates(spark: SparkSession, location: str,
                         output: str | None = None) -> DataFrame:
    """Upsert the status feed into loans; writes loans and the rejected updates."""
    out = _out(spark, output, "merge_status_updates")
    merged, rejects = U.merge_status_updates(read_table(spark, location, "loans"),
                                             read_table(spark, location, "loan_status_updates"))
    write_table(merged, out, "loans")
    write_table(rejects, out, "loan_status_rejects")
    return read_written(spark, out, "loans")


def apply_returns(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Credit returned copies back to stock; returns the written books."""
    out = _out(spark, output, "apply_returns")
    books = ST.apply_returns(read_table(spark, location, "books"),
                             read_table(spark, location, "loan_status_updates"))
    write_table(books, out, "books")
    return read_written(spark, out, "books", declared_schema("books"))


def replay_stock(spark: SparkSession, location: str) -> DataFrame:
    """Stock after every desk event (read-only)."""
    return ST.replay_stock(read_table(spark, location, "books"),
                           read_table(spark, location, "stock_events"))


def issue_books(spark: SparkSession, location: str, output: str | None = None,
                as_of=None, loan_days: int = 14) -> DataFrame:
    """Decide the borrow requests; writes outcomes, loans (old plus new) and
    books with lowered stock; returns the outcomes."""
    out = _out(spark, output, "issue_books")
    books, members, loans, requests = (read_table(spark, location, t) for t in
                                       ("books", "members", "loans", "issue_requests"))
    today = as_date(as_of)
    top = loans.select(F.coalesce(F.max("transaction_id"), F.lit(0))).scalar()
    decided = cut_lineage(ST.number_issues(ST.classify_requests(books, members, requests), top + 1))
    write_table(decided.select("request_seq", "reason", "message", "transaction_id"),
                out, "issue_outcomes")
    write_table(loans.unionByName(ST.new_loans(decided, today, loan_days)), out, "loans")
    write_table(ST.lower_stock(books, decided), out, "books")
    return read_written(spark, out, "issue_outcomes")


def register_members(spark: SparkSession, location: str, output: str | None = None,
                     as_of=None) -> DataFrame:
    """Admit applications; writes members (old plus accepted) and outcomes."""
    out = _out(spark, output, "register_members")
    new_members, outcomes = REG.register_members(
        read_table(spark, location, "members"),
        read_table(spark, location, "member_applications"), as_of=as_of)
    write_table(outcomes, out, "registration_outcomes")
    write_table(new_members, out, "members")
    return read_written(spark, out, "registration_outcomes")


LOOKUP_LAYOUTS = {
    "author": ("books", "books_by_author"),
    "title": ("books", "books_by_title"),
    "member_id": ("loans", "loans_by_member"),
    "book_id": ("loans", "loans_by_book"),
}


def write_clustered(df: DataFrame, location: str, table: str, by: str, tiebreak: str,
                    partitions: int | None = None) -> str:
    """Write ``df`` range-partitioned and sorted by ``by`` so that Parquet
    min/max statistics let a lookup on ``by`` skip almost every file and row
    group.  ``tiebreak`` joins the range key so that one hot value is spread
    over several files instead of one."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, by, tiebreak).sortWithinPartitions(by, tiebreak)
     .write.mode("overwrite").parquet(table_path(location, table)))
    return table_path(location, table)


def write_clustered_tables(spark: SparkSession, location: str,
                           output: str | None = None) -> DataFrame:
    """Write books laid out for lookups by author and by title, and loans for
    lookups by member_id and by book_id; returns the loans as written.

    One sort order cannot serve two lookup keys, so each table is written once
    per key (books is small; loans is written twice)."""
    out = _out(spark, output, "write_clustered_tables")
    books = read_table(spark, location, "books")
    loans = read_table(spark, location, "loans")
    write_clustered(books, out, "books_by_author", "author", "book_id")
    write_clustered(books, out, "books_by_title", "title", "book_id")
    write_clustered(loans, out, "loans_by_member", "member_id", "transaction_id")
    write_clustered(loans, out, "loans_by_book", "book_id", "transaction_id")
    return read_written(spark, out, "loans_by_member")


def lookup(spark: SparkSession, clustered_location: str, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``, read from the layout clustered
    on that column (the filter is pushed into the Parquet scan)."""
    _, layout = LOOKUP_LAYOUTS[column]
    return (read_written(spark, clustered_location, layout)
            .filter(F.col(column) == F.lit(value)))


def nightly_upkeep(spark: SparkSession, location: str, output: str | None = None, as_of=None,
                   rate=FINE_RATE, years: int = RETENTION_YEARS) -> DataFrame:
    """Bring loans, archive and stock up to date with the night's status changes.

    The changed loans are written once, as ``loan_changes``; the live table, the
    archive (old rows first) and the quarantine of conflicting versions are then
    taken from there, so all of them show the same changes.  Books get their
    returned copies back.  Returns every remaining loan, marked where archived.
    """
    out = _out(spark, output, "nightly_upkeep")
    feed = read_table(spark, location, "loan_status_updates")
    write_table(U.nightly_changes(read_table(spark, location, "loans"), feed, as_of, rate, years), out, "loan_changes")
    changes = read_written(spark, out, "loan_changes")
    remaining = changes.filter("not conflicting").drop("conflicting")
    write_table(changes.filter("conflicting").drop("conflicting", "archived"), out, "loans_quarantine")
    archive = read_table(spark, location, "loan_archive").withColumn("fine_amount", F.col("fine_amount").cast(WIDE_MONEY))
    write_table(archive.unionByName(remaining.filter("archived").drop("archived")), out, "loan_archive")
    write_table(remaining.filter("not archived").drop("archived"), out, "loans")
    write_table(ST.apply_returns(read_table(spark, location, "books"), feed), out, "books")
    return remaining


def merge_duplicate_members(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Fold accounts that share an email into the oldest one and move their loans to it.

    Writes members, loans and the archive; returns (member_id, kept_member_id) of every account."""
    out = _out(spark, output, "merge_duplicate_members")
    members = read_table(spark, location, "members")
    write_table(CU.kept_accounts(members), out, "kept_accounts")
    kept = read_written(spark, out, "kept_accounts")
    write_table(members.join(kept.filter("member_id = kept_member_id").select("member_id"), "member_id", "left_semi"), out, "members")
    for table in ("loans", "loan_archive"):
        write_table(CU.under_kept_accounts(read_table(spark, location, table), kept), out, table)
    return kept


def standardise_spellings(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Give categories, authors, publishers and membership types one spelling each.

    Writes books and members; returns every stored value with its standard spelling."""
    out = _out(spark, output, "standardise_spellings")
    books, members = read_table(spark, location, "books"), read_table(spark, location, "members")
    found = CU.standard_spellings({"category": books, "author": books, "publisher": books, "membership_type": members})
    write_table(found, out, "spellings")
    spellings = read_written(spark, out, "spellings")
    write_table(CU.with_standard_spellings(books, spellings, "category", "author", "publisher"), out, "books")
    write_table(CU.with_standard_spellings(members, spellings, "membership_type"), out, "members")
    return spellings


ARCHIVE_PARTITIONS_SQL = """
SELECT transaction_id, member_id, book_id, issue_date, due_date, return_date, fine_amount, status,
       CAST(year(return_date) AS INTEGER) AS return_year
FROM loan_archive
"""


def archive_partitions(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the loan archive with one partition per year of return, loans without
    a return date in one of their own; returns the archive as written.

    Rows are dealt by ranges of return date and id, so a task writes to few years
    and a large year is written by several tasks.  A filter on ``return_year``
    reads that year's files only.  A rerun replaces the whole table."""
    out = _out(spark, output, "archive_partitions")
    archive = read_table(spark, location, "loan_archive").withColumn("return_year", F.year("return_date"))
    path = table_path(out, "loan_archive_by_year")
    (archive.repartitionByRange("return_date", "transaction_id").write.partitionBy("return_year")
     .option("partitionOverwriteMode", "static").mode("overwrite").parquet(path))
    return spark.read.schema(archive.schema).parquet(path)


def fine_lookup(spark: SparkSession, location: str, as_of=None, rate=FINE_RATE) -> DataFrame:
    """The fine due for every loan that the status feed names (read-only)."""
    return FI.fine_lookup(read_table(spark, location, "loans"), read_table(spark, location, "loan_status_updates"), as_of, rate)


def mark_overdue_loans(spark: SparkSession, location: str, output: str | None = None, as_of=None) -> DataFrame:
    """Write the loans with those out past their due date marked Overdue; returns them as written."""
    out = _out(spark, output, "mark_overdue_loans")
    write_table(U.mark_overdue_loans(read_table(spark, location, "loans"), as_of), out, "loans")
    return read_written(spark, out, "loans")


def loan_status_history(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the periods every loan spent in each status, from the status feed; returns them as written."""
    out = _out(spark, output, "loan_status_history")
    write_table(FD.loan_status_history(read_table(spark, location, "loan_status_updates")), out, "loan_status_history")
    return read_written(spark, out, "loan_status_history")
