"""Removal of lines that many documents share, decided on line hashes alone.

Lines are split off, hashed, range-partitioned by hash and document and sorted
by position.  A stream over that order marks the first occurrence of each line
in each document, so counting a line's documents needs no set in memory, and a
line found everywhere spreads over many ranges.  The decision comes back as one
compressed bitmap per document; texts are read again only to apply it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ranking import broadcast_if_small
from shelfwise.llm.common import ROW_KEY, SPACES, join_on_row_key, lower_ascii, with_row_key
from shelfwise.sources.tables import materialise

_LINE = ["_h1", "_h2"]


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_drop_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      keep_first: bool = False) -> DataFrame:
    """(doc_id, _text_hash, drop_bits) for every document that loses lines.

    A line is compared without white space at its ends and with A-Z in lower
    case.  Lines of at least ``min_chars`` characters found in ``min_docs``
    documents or more are dropped everywhere, or everywhere but at their first
    place by document and position when ``keep_first``.  ``drop_bits`` maps
    the number of a 64-line block to its bits, bit ``i % 64`` of block
    ``i / 64`` for line ``i``; blocks that keep all lines are left out.
    Repeated rows (same id and text) count as one document.
    """
    key = F.btrim(lower_ascii(F.col("_line")), F.lit(SPACES))
    lines = (with_row_key(docs.select("doc_id", "text"))
             .select(*ROW_KEY, F.posexplode(_lines(F.col("text"))).alias("_at", "_line"))
             .withColumn("_key", key).filter(F.char_length("_key") >= min_chars)
             .select(*ROW_KEY, "_at", F.xxhash64("_key").alias("_h1"),
                     F.xxhash64(F.lit(1), "_key").alias("_h2")))
    lines = materialise(lines, "line-hashes")
    order = [*_LINE, *ROW_KEY]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order, "_at")
    in_document = Window.partitionBy(*order).orderBy("_at")
    marked = ranged.withColumn("_first", F.row_number().over(in_document) == 1)
    place = F.struct(*ROW_KEY, "_at")
    shared = (marked.filter("_first").groupBy(*_LINE)
              .agg(F.count(F.lit(1)).alias("_docs"), F.min(place).alias("_place"))
              .filter(F.col("_docs") >= min_docs).drop("_docs", *([] if keep_first else ["_place"])))
    # a line in a third of all documents would otherwise bring all its places to one task
    dropped = lines.join(broadcast_if_small(shared), _LINE)
    if keep_first:
        dropped = dropped.filter(~place.eqNullSafe(F.col("_place")))
    bit = F.expr("shiftleft(1L, cast(_at % 64 as int))")
    return (dropped.groupBy(*ROW_KEY, F.expr("cast(_at div 64 as int)").alias("_block")).agg(F.bit_or(bit).alias("_bits"))
            .groupBy(*ROW_KEY).agg(F.map_from_entries(F.collect_list(F.struct("_block", "_bits")))
                                   .alias("drop_bits")))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      keep_first: bool = False) -> DataFrame:
    """``docs`` with the kept lines as ``text``, and two more columns:
    ``n_lines`` before dropping and ``n_dropped``.

    A null or empty text is one empty line and stays as it is unless empty
    lines are shared and ``min_chars`` is 0.  All other columns stay whatever
    their names, but for input columns of the two new names.
    """
    bitmaps = line_drop_bitmaps(docs, min_docs, min_chars, keep_first)
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    others = [c for c in columns if c not in ("doc_id", "text")]
    # in one struct, other columns cannot clash with those that this function makes
    rows = docs.select("doc_id", "text", F.struct(*others).alias("_others"))
    joined = join_on_row_key(with_row_key(rows), bitmaps)
    lines = _lines(F.col("text"))
    # one array slot per block, so that testing a line is a plain index lookup
    blocks = F.expr("transform(sequence(0, array_max(map_keys(drop_bits))), "
                    "b -> coalesce(element_at(drop_bits, b), 0L))")
    out = joined.withColumn("n_lines", F.size(lines).cast("long")).withColumn("_blocks", blocks)
    kept = F.filter(lines, lambda line, i: (
        F.coalesce(F.get(F.col("_blocks"), F.floor(i / 64).cast("int")), F.lit(0))
        .bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i % 64)) == 0))
    return (out.withColumn("_kept", F.when(F.col("drop_bits").isNotNull(), kept))
            .withColumn("n_dropped", F.when(F.col("_kept").isNull(), 0)
                        .otherwise(F.col("n_lines") - F.size("_kept")).cast("long"))
            .withColumn("text", F.when(F.col("_kept").isNull(), F.col("text"))
                        .otherwise(F.array_join("_kept", "\n")))
            .select(*[F.col("_others")[c].alias(c) if c in others else c for c in columns], "n_lines", "n_dropped"))
