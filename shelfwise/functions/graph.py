"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ranking import deal, parts_for
from shelfwise.sources.tables import materialise, release


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest of u and all its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u").withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an undirected edge list.

    ``component`` is the smallest node of the component; nodes may be of any
    type that can be ordered.  Each round links the larger neighbours of every
    node, then the smaller ones, to the smallest neighbour.  Paths shorten to
    stars in a number of rounds that grows with the logarithm of their length,
    and no node ever has to gather its neighbours in one place.  Edges with a
    null end are ignored.  Every round is written to the shared folder.
    """
    now = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
           .filter(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
    loops = now.filter("u = v").select("u", "v")
    now, state = materialise(now.filter("u <> v"), "components"), None
    while True:
        parts = parts_for(now)  # pairs of nodes are dealt into these before copies are dropped
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = deal(_to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")), parts, "u", "v").distinct()
        small = _to_smallest(large)
        merged = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .unionByName(small.select("u", F.col("m").alias("v"))).filter("u <> v"))
        merged = materialise(deal(merged, parts, "u", "v").distinct(), "components")
        release(now)
        now = merged
        before, state = state, now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
    roots = now.select(F.col("v").alias("u"), "v").distinct()
    alone = loops.join(now.select("u").unionByName(roots.select("u")), "u", "left_anti")
    return now.unionByName(roots).unionByName(alone.select("u", "v")).select(
        F.col("u").alias("node"), F.col("v").alias("component"))
