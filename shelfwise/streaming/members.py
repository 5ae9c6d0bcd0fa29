"""Streaming member registration.

Applications are decided batch by batch against the fixed members snapshot
plus every applicant accepted in earlier epochs, with the same rules and the
same in-batch ordering as the batch job.  Accepted applicants and outcomes are
written per epoch; a replayed epoch reads only earlier epochs and overwrites
its own folders, so a restart never decides an application twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.expressions import as_date
from shelfwise.operators.registration import decide_applications
from shelfwise.sources.schemas import MEMBERS
from shelfwise.sources.tables import cut_lineage, read_table
from shelfwise.streaming.common import (
    await_done, init_epochs, read_earlier, read_epochs, run_location, stream_table, trigger_options,
    write_epoch)

OUTCOME_SCHEMA = T.StructType([T.StructField("request_seq", T.LongType()),
                               T.StructField("member_id", T.LongType()),
                               T.StructField("accepted", T.BooleanType())])


def register_members(spark: SparkSession, source: str, snapshot: str,
                     output: str | None = None, as_of=None, available_now: bool = True,
                     interval: str = "1 minute",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Admit applications as they stream in; appends accepted applicants to
    ``<output>/members`` (dated ``as_of``) and outcomes to ``<output>/outcomes``."""
    out = run_location(spark, output, "stream_register_members")
    today = as_date(as_of)
    snapshot_members = read_table(spark, snapshot, "members")
    init_epochs(spark, f"{out}/members", MEMBERS)
    init_epochs(spark, f"{out}/outcomes", OUTCOME_SCHEMA)

    def decide(batch: DataFrame, epoch_id: int) -> None:
        admitted_before = read_earlier(spark, f"{out}/members", MEMBERS, epoch_id).drop("epoch")
        current = snapshot_members.unionByName(admitted_before)
        apps = cut_lineage(batch)
        decided = cut_lineage(decide_applications(current, apps))
        outcomes = apps.select("request_seq", "member_id").join(decided, "request_seq")
        admitted = (apps.join(decided.filter("accepted"), "request_seq", "left_semi")
                    .withColumn("membership_date", F.lit(today)).select(*MEMBERS.fieldNames()))
        write_epoch(admitted, f"{out}/members", epoch_id)
        write_epoch(outcomes, f"{out}/outcomes", epoch_id)

    applications = stream_table(spark, source, "member_applications", max_files_per_trigger)
    query = (applications.writeStream.foreachBatch(decide)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(**trigger_options(available_now, interval)).start())
    if not available_now:
        return query
    await_done(query)
    return read_epochs(spark, f"{out}/outcomes", OUTCOME_SCHEMA).drop("epoch")
