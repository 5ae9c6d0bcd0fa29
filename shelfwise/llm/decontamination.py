"""Passages of benchmark items inside documents, by SimHash windows and exact comparison.

Windows as long as an item slide over every text.  A window that holds too few
shingles of any item cannot be similar enough and is passed over; every other
one gets a SimHash of its five-word shingles.  The 64 bits are indexed in
five blocks: fingerprints within the radius differ by a fifth of it or less in
some block, so looking up all block values that near misses none of them.  The
items found that way are compared exactly, with shingles weighted by how often
they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import acos, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import texts, with_row_key
from shelfwise.llm.words import chunks, ranges, shingles, split_words, text_buffers

SIZE = 5  # words per shingle
_BLOCKS, _BLOCK_BITS = 5, 13
_PLACES = 4096  # windows of one size fingerprinted at once; bounds a worker's memory
_SEEN_BITS = 24

#: Characters of benchmark text searched for in one pass; more is searched in more passes.
PASS_CHARACTERS = 5_000_000


def hamming_radius(similarity: float) -> int:
    """Bits of 64 that the SimHashes of two equally long texts of this similarity differ in, at most.

    A bit differs with the probability of the angle between the texts' shingle
    counts, as a part of a half turn; 3.3 standard deviations are added.
    """
    share = acos(2 * similarity / (1 + similarity)) / pi
    return int(64 * share + 3.3 * sqrt(64 * share * (1 - share)))


def _near_values(radius: int) -> np.ndarray:
    """All masks of a block with at most ``radius`` bits."""
    return np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(_BLOCK_BITS), n)])


def _block_keys(size_class: np.ndarray | int, prints: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """The keys of each fingerprint's blocks, changed by every mask; one row per fingerprint."""
    blocks = np.arange(_BLOCKS)
    values = (prints[:, None] >> (blocks * _BLOCK_BITS).astype(np.uint64)).astype(np.int64) & ((1 << _BLOCK_BITS) - 1)
    place = (np.reshape(size_class, (-1, 1)) * _BLOCKS + blocks) << _BLOCK_BITS
    return ((place | values)[:, :, None] ^ masks).reshape(len(prints), -1)


class _Fingerprints:
    """SimHashes of windows of ``grams``, of which only the parts inside some window are kept as bits."""

    def __init__(self, grams: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.base = int(starts.min())
        size = int(ends.max()) - self.base
        inside = np.cumsum(np.bincount(starts - self.base, minlength=size + 1) - np.bincount(ends - self.base, minlength=size + 1))[:size] > 0
        self.at = np.concatenate([[0], np.cumsum(inside)])
        kept = grams[self.base:self.base + size][inside]
        self.total = np.zeros((len(kept) + 1, 64), np.int32)
        np.cumsum(np.unpackbits(kept.view(np.uint8).reshape(-1, 8), axis=1), axis=0, out=self.total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        ones = self.total[self.at[ends - self.base]] - self.total[self.at[starts - self.base]]
        return np.packbits(2 * ones > (ends - starts)[:, None], axis=1).view(np.uint64).ravel()


class ItemIndex:
    """SimHashes of benchmark items, to find passages of ``similarity`` or more."""

    def __init__(self, items: list[str], similarity: float):
        words = split_words(*text_buffers(pa.array(items, pa.large_string())))
        grams, first = shingles(words, SIZE)
        self.grams = [np.sort(grams[a:b]) for a, b in zip(first[:-1], first[1:])]
        self.similarity, self.radius = similarity, hamming_radius(similarity)
        self.seen = np.zeros(1 << _SEEN_BITS, bool)
        self.items = np.flatnonzero(np.diff(words.first) >= SIZE)
        starts, ends = first[self.items], first[self.items + 1]
        self.seen[grams[ranges(starts, ends - starts)] >> np.uint64(64 - _SEEN_BITS)] = True
        self.sizes, size_class = np.unique(ends - starts, return_inverse=True)
        self.prints = np.zeros(0, np.uint64)
        if len(self.items):
            parts = range(0, len(starts), _PLACES)
            self.prints = np.concatenate([_Fingerprints(grams, starts[a:a + _PLACES], ends[a:a + _PLACES])
                                          .of(starts[a:a + _PLACES], ends[a:a + _PLACES]) for a in parts])
        # some block differs by this much at most; one bit of it is tried on the side of the texts
        apart = self.radius // _BLOCKS
        self.masks = _near_values(min(apart, 1))
        keys = _block_keys(size_class, self.prints, _near_values(max(apart - 1, 0)))
        order = np.argsort(keys, axis=None)
        self.found = (order // max(keys.shape[1], 1)).astype(np.int32)
        # an entry that no key has comes last, so that every search ends at one
        self.keys, starts = np.unique(np.append(keys.ravel()[order], np.iinfo(np.int64).max), return_index=True)
        self.starts = np.append(starts, starts[-1])

    def known(self, grams: np.ndarray) -> np.ndarray:
        """Places of all shingles that items have, and of some others."""
        return np.flatnonzero(self.seen[grams >> np.uint64(64 - _SEEN_BITS)])

    def candidates(self, grams: np.ndarray, first: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, item) wherever a window of a row and an item as long have fingerprints within the radius.

        ``places`` are those of known shingles.  The window most similar to an
        item starts with one, so others need no fingerprint.
        """
        pairs = [np.zeros(0, np.int64)]
        rows = np.searchsorted(first, places, "right") - 1
        for a in range(0, len(places), _PLACES):
            starts, row = places[a:a + _PLACES], rows[a:a + _PLACES]
            windows = []
            for size_class, size in enumerate(self.sizes.tolist()):
                ends = np.minimum(starts + size, first[row + 1])
                held = np.searchsorted(places, ends) - np.arange(a, a + len(starts))
                enough = held * (1 + self.similarity) >= self.similarity * (ends - starts + size) - 1e-6
                if enough.any():
                    windows.append((size_class, starts[enough], ends[enough], row[enough]))
            if windows:
                prints = _Fingerprints(grams, *(np.concatenate([w[i] for w in windows]) for i in (1, 2)))
                pairs += [self._near(size_class, prints.of(start, end), of) for size_class, start, end, of in windows]
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.grams))

    def _near(self, size_class: int, prints: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """row * number of items + item for all items of a size within the radius of a row's fingerprint."""
        prints, which = np.unique(prints, return_inverse=True)  # copies of a passage are looked up once
        keys = _block_keys(size_class, prints, self.masks)
        at = np.searchsorted(self.keys, keys)
        of, at = np.nonzero(self.keys[at] == keys)[0], at[self.keys[at] == keys]
        count = self.starts[at + 1] - self.starts[at]
        item, of = self.found[ranges(self.starts[at], count)], np.repeat(of, count)
        near = np.bitwise_count(prints[of] ^ self.prints[item]) <= self.radius
        found = np.unique(of[near] * len(self.items) + item[near])
        of, item = np.divmod(found, len(self.items))
        # each row once per fingerprint, with all items near it
        seen = np.unique(rows * len(prints) + which)
        row, which = np.divmod(seen, len(prints))
        begin, end = np.searchsorted(of, which), np.searchsorted(of, which, "right")
        return np.repeat(row, end - begin) * len(self.grams) + self.items[item[ranges(begin, end - begin)]]

    def best_window(self, item: int, grams: np.ndarray, places: np.ndarray, length: int) -> tuple[float, int]:
        """Jaccard similarity and start of the first window most similar to an item.

        Shingles are weighted by their occurrences.  ``grams`` at ``places`` are
        those of the text's ``length`` shingles that the item may have; windows
        are as long as the item, or end with the text.
        """
        mine = self.grams[item]
        times = np.searchsorted(mine, grams, "right") - np.searchsorted(mine, grams, "left")
        order = np.flatnonzero(times)
        if not len(order):
            return 0.0, 0
        order = order[np.argsort(grams[order], kind="stable")]
        grams, places, times = grams[order], places[order], times[order]
        # an occurrence counts in the windows that hold it and fewer than ``times`` earlier ones
        earlier = np.arange(len(grams)) - times
        full = earlier >= np.searchsorted(grams, grams)
        opens = np.maximum(np.where(full, places[np.maximum(earlier, 0)] + 1, 0), places - len(mine) + 1)
        # the similarity is highest where an occurrence comes in or just before one goes out
        starts = np.unique(np.concatenate([opens, places]))
        common = np.searchsorted(np.sort(opens), starts, "right") - np.searchsorted(np.sort(places), starts)
        score = common / (len(mine) + np.minimum(len(mine), length - starts) - common)
        best = int(np.argmax(score))
        return float(score[best]), int(starts[best])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, _text_hash, item_id, start, similarity) of benchmark items found in documents.

    One row per document row and item: the window, as many words long as the
    item and starting at word ``start``, whose weighted five-word shingles are
    most similar, if ``similarity`` or more.  Case does not count.
    Items of fewer than five words say nothing and are left out, as are null
    texts; an item id with several texts counts once, by the best of them.
    A passage is missed only if its fingerprint lies beyond ``hamming_radius``
    of its item's.  Benchmarks are searched for in passes of ``PASS_CHARACTERS``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).filter("text is not null").distinct()
    rows = with_row_key(texts(docs)).withColumn("text", F.lower("text"))
    schema = "doc_id long, _text_hash long, item_id long, start long, similarity double"
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    passes = size // PASS_CHARACTERS + 1
    found = None
    for k in range(passes):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        part = rows.mapInArrow(_search([i.item_id for i in block], [i.text for i in block], similarity), schema)
        found = part if found is None else found.unionByName(part)
    return found if size else spark.createDataFrame([], schema)


def _search(ids: list, items: list[str], similarity: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, similarity)
        for batch in batches:
            for at, to in chunks(batch["text"]):
                part = batch.slice(at, to - at)
                grams, first = shingles(split_words(*text_buffers(part["text"])), SIZE)
                places = index.known(grams)
                pairs = index.candidates(grams, first, places)
                grams = grams[places]
                best: dict[tuple[int, int], tuple[float, int]] = {}
                bounds = np.searchsorted(places, first)
                for row, item in zip(*map(np.ndarray.tolist, pairs)):
                    own = slice(bounds[row], bounds[row + 1])
                    score, start = index.best_window(item, grams[own], places[own] - first[row], int(first[row + 1] - first[row]))
                    key = row, ids[item]
                    if score >= similarity and (score, -start) > best.get(key, (0.0, 0)):
                        best[key] = score, -start
                rows = [row for row, _ in best]
                at_rows = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(at_rows), part["_text_hash"].take(at_rows), pa.array([item for _, item in best], pa.int64()),
                     pa.array([-int(place) for _, place in best.values()], pa.int64()),
                     pa.array([score for score, _ in best.values()], pa.float64())],
                    ["doc_id", "_text_hash", "item_id", "start", "similarity"])
    return search
