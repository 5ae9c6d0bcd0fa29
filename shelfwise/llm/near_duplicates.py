"""Similarity join of documents on word n-grams, by MinHash bands and exact verification.

Documents with the same words in the same order form a class, and only one
document of each class is compared.  Two classes meet in a bucket when all
MinHash values of a band agree.  Buckets go over the cluster in blocks of
bounded size; a task compares the full n-gram sets of two blocks and returns
counts and a spanning forest of the links it finds, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.graph import connected_components
from shelfwise.llm.common import ROW_KEY, join_on_row_key, with_row_key
from shelfwise.llm.words import chunks, mix, shingles, split_words, text_buffers
from shelfwise.sources.tables import materialise

#: N-grams per block of a bucket: two blocks are compared in one task.
BLOCK_NGRAMS = 500_000


def choose_bands(similarity: float, recall: float, most_hashes: int = 80) -> tuple[int, int]:
    """(bands, rows per band): as many rows as ``most_hashes`` allows while a pair of the
    given similarity still shares a band with probability ``recall``."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("most_hashes is too small for this similarity and recall")
    return best


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per document: its class (a 128-bit hash of its words in order), n-grams and band hashes."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    masks = random.integers(0, 2**63, bands * rows, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in chunks(batch["text"]):
                part = batch.slice(at, to - at)
                words = split_words(*text_buffers(part["text"]))
                grams, first = shingles(words, size)
                full = np.flatnonzero(np.diff(first))
                order = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(
                    words.first[:-1], np.diff(words.first)).astype(np.uint64)
                keys = np.zeros((2, len(part)), np.int64)
                lows = np.zeros((len(full), bands * rows), np.uint64)
                if len(full):
                    for k in range(2):
                        placed = mix(words.hashes ^ mix(order, k + 1), k)
                        keys[k, full] = np.add.reduceat(placed, words.first[full]).view(np.int64)
                    for k in range(bands * rows):
                        lows[:, k] = np.minimum.reduceat((grams ^ masks[k]) * factors[k], first[full])
                hashes = np.zeros((len(full), bands), np.uint64)
                for k in range(rows):
                    hashes = mix(hashes + lows[:, k::rows], k + 1)
                hashes = mix(hashes ^ np.arange(bands, dtype=np.uint64))
                offsets = np.zeros(len(part) + 1, np.int32)
                offsets[full + 1] = bands
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["_text_hash"], pa.array(keys[0]), pa.array(keys[1]), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)),
                                              pa.array(hashes.view(np.int64).ravel()))],
                    ["doc_id", "_text_hash", "k1", "k2", "n_ngrams", "bands"])

    return with_row_key(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).mapInArrow(
        sign, "doc_id long, _text_hash long, k1 long, k2 long, n_ngrams long, bands array<long>")


def _ngram_sets(docs: DataFrame, size: int) -> DataFrame:
    """(k1, k2, ngrams): the distinct n-gram hashes of each document, packed."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in chunks(batch["text"]):
                part = batch.slice(at, to - at)
                grams, first = shingles(split_words(*text_buffers(part["text"])), size)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([part["k1"], part["k2"], pa.array(sets, pa.binary())], ["k1", "k2", "ngrams"])

    return docs.select("k1", "k2", "text").mapInArrow(gather, "k1 long, k2 long, ngrams binary")


def _compare(similarity: float):
    """Links between the members of two blocks of a bucket, or within one block."""

    def compare(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values(["k1", "k2"], ignore_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in members["ngrams"]]
        size = np.array([len(s) for s in sets])
        first = np.concatenate([[0], np.cumsum(size)])
        _, ids = np.unique(np.concatenate(sets), return_inverse=True)
        bands = np.stack(members["bands"].to_numpy())
        band, block = int(members["band"].iloc[0]), members["block"].to_numpy()
        one_block = members["low"].iloc[0] == members["high"].iloc[0]
        here = np.zeros(ids.max() + 1, np.int64)
        links, label = np.zeros(len(sets), np.int64), np.arange(len(sets))
        for i in range(len(sets) - 1):
            mine = ids[first[i]:first[i + 1]]
            here[mine] = 1
            common = np.add.reduceat(here[ids[first[i + 1]:]], first[i + 1:-1] - first[i + 1])
            here[mine] = 0
            near = common >= similarity * (size[i] + size[i + 1:] - common)
            # a pair that meets in an earlier band is counted there
            near &= ~(bands[i + 1:, :band] == bands[i, :band]).any(axis=1)
            if not one_block:
                near &= block[i + 1:] != block[i]
            others = np.flatnonzero(near) + i + 1
            if len(others):
                links[i] += len(others)
                links[others] += 1
                label[np.isin(label, label[others])] = label[i]
        found = np.flatnonzero(links)
        root = label[found]
        key = members[["k1", "k2"]].to_numpy()
        return pd.DataFrame({"k1": key[found, 0], "k2": key[found, 1], "n_links": links[found],
                             "r1": key[root, 0], "r2": key[root, 1]})

    return compare


def similar_documents(docs: DataFrame, size: int = 5, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """The class and links of every document under n-gram Jaccard similarity.

    Returns one row per row of ``docs``: doc_id, _text_hash, ``class_id`` (the
    smallest doc_id of all documents linked to it, directly or through others,
    its own if none), ``text_id`` (the smallest doc_id with the same words in
    the same order), ``n_links`` (other texts whose sets of ``size``-word
    n-grams have Jaccard similarity ``similarity`` or more) and ``keep`` (true
    for the row that stands for its class).  A link at exactly the threshold
    is found with probability ``recall``, closer ones more surely.  Texts of
    fewer than ``size`` words have one n-gram of all their words; null texts
    and texts without words form one class and have no links.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = materialise(_signatures(docs, size, bands, rows), "signatures")
    key = ["k1", "k2"]
    classes = materialise(signed.groupBy(*key).agg(
        F.min(F.struct(*ROW_KEY)).alias("first"), F.min("doc_id").alias("text_id"),
        F.first("n_ngrams").alias("n_ngrams"), F.first("bands").alias("bands")), "text-classes")
    places = classes.select(*key, "n_ngrams", F.posexplode("bands").alias("band", "bucket"))
    buckets = (places.groupBy("bucket", "band")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("n_ngrams").alias("_ngrams"),
                    F.bit_xor(F.xxhash64(*key)).alias("_who"), F.bit_xor(F.xxhash64(F.lit(1), *key)).alias("_who2"))
               .filter("_n > 1")
               # buckets with the same members say nothing new: the first band's stays
               .groupBy("_who", "_who2", "_n").agg(F.min(F.struct("band", "bucket", "_ngrams")).alias("b")).select("b.*"))
    blocks = F.ceil(F.col("_ngrams") / BLOCK_NGRAMS).cast("int")
    members = (places.drop("n_ngrams").join(buckets, ["bucket", "band"])
               .withColumn("block", F.pmod(F.xxhash64(*key), blocks).cast("int"))
               .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select(*key, "bucket", "band", "block", F.least("block", "_other").alias("low"),
                       F.greatest("block", "_other").alias("high")))
    members = materialise(members, "bucket-members")
    compared = members.select(*key).distinct().join(classes, key)
    texts = join_on_row_key(with_row_key(docs.select("doc_id", "text")),
                            compared.select("first.*", *key), "inner").dropDuplicates(key)
    sets = _ngram_sets(texts, size).join(classes.select(*key, "bands"), key)
    found = materialise(members.join(sets, key).groupBy("bucket", "low", "high").applyInPandas(
        _compare(similarity), "k1 long, k2 long, n_links long, r1 long, r2 long"), "links")
    groups = connected_components(found.select(F.struct(*key).alias("a"), F.struct(F.col("r1").alias("k1"), F.col("r2").alias("k2")).alias("b")), "a", "b")
    linked = (found.groupBy(*key).agg(F.sum("n_links").alias("n_links"))
              .join(groups.select("node.*", F.col("component").alias("_group")), key))
    classes = classes.drop("bands", "n_ngrams").join(linked, key, "left").withColumn(
        "_group", F.coalesce("_group", F.struct(*key)))
    heads = classes.groupBy("_group").agg(F.min("text_id").alias("class_id"), F.min("first").alias("_head"))
    classes = classes.join(heads, "_group").select(*key, "text_id", "n_links", "class_id", "_head")
    return signed.select(*ROW_KEY, *key).join(classes, key).select(
        *ROW_KEY, "class_id", "text_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.struct(*ROW_KEY).eqNullSafe(F.col("_head")).alias("keep"))
