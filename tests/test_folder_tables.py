"""Tables stored as folders of part files: feeds, schema checks and rewritten loans."""

import os

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import reports, streams, upkeep
from shelfwise.sources.tables import SchemaMismatch, read_table

from conftest import sf


def test_streams_read_folders_like_files(spark, scratch):
    location = sf("sf0.001")
    for table in ("stock_events", "books", "loan_status_updates"):
        spark.read.parquet(f"{location}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (streams.stream_daily_circulation, streams.stream_status_updates_ingest):
        one, parts = job(spark, location), job(spark, scratch)
        assert not one.isEmpty() and one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty()


@pytest.mark.parametrize("change", [
    lambda d: d.drop("status"), lambda d: d.drop("status").limit(0), lambda d: d.withColumn("book_id", F.col("book_id").cast("string")),
    lambda d: d.withColumn("fine_amount", F.col("fine_amount").cast("decimal(5,2)"))])
def test_every_part_file_is_checked_before_loading(spark, scratch, change):
    location = sf("sf0.001")
    for table in ("books", "members", "loans"):
        spark.read.parquet(f"{location}/{table}.parquet").write.parquet(f"{scratch}/in/{table}.parquet")
    change(spark.read.parquet(f"{location}/loans.parquet").limit(9)).coalesce(1).write.mode("append").parquet(f"{scratch}/in/loans.parquet")
    with pytest.raises(SchemaMismatch):
        upkeep.load_library_tables(spark, f"{scratch}/in", f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_fines_can_be_recomputed_again(spark, scratch):
    once = upkeep.recompute_fines(spark, sf("sf0.001"), f"{scratch}/1")
    twice = upkeep.recompute_fines(spark, f"{scratch}/1", f"{scratch}/2")
    assert once.schema == twice.schema and once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert reports.monthly_fines(spark, f"{scratch}/1").count() > 0


def test_every_job_that_writes_loans_runs_on_recomputed_fines(spark, scratch):
    for table in ("books", "members", "loan_archive", "loan_status_updates", "issue_requests"):
        spark.read.parquet(f"{sf('sf0.001')}/{table}.parquet").write.parquet(f"{scratch}/in/{table}.parquet")
    upkeep.recompute_fines(spark, sf("sf0.001"), f"{scratch}/in")
    for job in (upkeep.archive_loans, upkeep.merge_status_updates, upkeep.ingest_loans_snapshot, upkeep.write_clustered_tables,
                upkeep.issue_books, upkeep.nightly_upkeep, upkeep.merge_duplicate_members):
        out = f"{scratch}/{job.__name__}"
        assert len(job(spark, f"{scratch}/in", out).collect()) > 0
        for table in filter(lambda name: name.startswith("loan"), os.listdir(out)):
            rows = spark.read.parquet(f"{out}/{table}").collect()
            assert rows or "reject" in table or "quarantine" in table
    assert upkeep.lookup(spark, f"{scratch}/write_clustered_tables", "member_id", 1).columns
