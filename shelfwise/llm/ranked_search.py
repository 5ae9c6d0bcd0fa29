"""Documents ranked for search items by one scan of their texts, without an index.

An Aho-Corasick automaton holds every term of the items between two guards, so
that only whole terms match.  It runs over the normalised texts; its outputs
give each document's term counts, and a table from terms to items turns them
into scores.  A first scan counts in how many documents each term stands, a
second one scores; both keep totals of bounded size per task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import chunks, ranges, text_buffers

#: Items searched for in one pass: characters of their texts, and their number.
PASS_CHARACTERS = 4_000_000
PASS_ITEMS = 20_000
_CELLS = 4_000_000  # scores and term-item pairs worked on at once

# Letters, digits and all bytes beyond ASCII make terms; A to Z count as a to z.
_GUARD = b" "
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_NO_ID = 2**63 - 1  # stands for a null doc_id, which ranks last among equals

OUTPUT = "item_id long, rank int, doc_id long, score long"


def terms_of(text: str) -> list[str]:
    """The terms of a text in order, each UTF-8 byte as one character."""
    return text.encode().translate(_NORMAL).decode("latin-1").split(" ")


@dataclass
class Counted:
    """Term counts of some documents: (document, term, times) sorted by document, and all terms per document."""

    document: np.ndarray
    term: np.ndarray
    times: np.ndarray
    length: np.ndarray


class TermScanner:
    """Counts the given terms in texts."""

    def __init__(self, terms: list[str]):
        self.size = len(terms)
        self.automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            self.automaton.add_word(f" {term} ", i)
        self.automaton.make_automaton()

    def count(self, texts: pa.Array) -> Counted:
        data, first = text_buffers(texts)
        raw = data.tobytes().translate(_NORMAL)
        joined = _GUARD + _GUARD.join([raw[a:b] for a, b in itertools.pairwise(first.tolist())]) + _GUARD
        starts = first[:-1] + np.arange(len(texts)) + 1
        inside = np.frombuffer(joined, np.uint8) != 32
        begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        length = np.diff(np.append(np.searchsorted(begins, starts), len(begins)))
        found = np.fromiter(itertools.chain.from_iterable(self.automaton.iter(joined.decode("latin-1"))), np.int64).reshape(-1, 2)
        document = np.searchsorted(starts, found[:, 0], "right") - 1
        keys, times = np.unique(document * self.size + found[:, 1], return_counts=True)
        return Counted(*np.divmod(keys, self.size), times, length)


def _count_terms(docs: DataFrame, terms: list[str]) -> tuple[np.ndarray, int, int]:
    """Documents holding each term, documents with any term at all, and all terms with repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, total = TermScanner(terms), np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for at, to in chunks(batch["text"]):
                found = scanner.count(batch["text"].slice(at, to - at))
                total[:-2] += np.bincount(found.term, minlength=len(terms))
                total[-2:] += np.count_nonzero(found.length), found.length.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["at", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    for r in docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        total[r["at"]] = r.n
    return total[:-2], int(total[-2]), int(total[-1])


class ItemScorer:
    """Scores documents for items from their term counts; all sums are 64-bit integers."""

    def __init__(self, items: list[dict[int, int]], weights: np.ndarray, n_documents: int, n_terms: int):
        pairs = sorted((term, item, times) for item, own in enumerate(items) for term, times in own.items())
        term, self.item, self.repeats = np.array(pairs, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(weights) + 1))
        self.weights, self.n_items, self.n_documents, self.n_terms = weights, len(items), n_documents, n_terms

    def scores(self, found: Counted) -> Iterator[tuple[int, np.ndarray]]:
        """(number of the first document, scores of documents by items) for some documents at a time."""
        norm = 100 - 75 + (75 * found.length * self.n_documents) // max(self.n_terms, 1)
        gain = self.weights[found.term] * ((1_000_000_000 * found.times) // (1000 * found.times + 8 * norm[found.document]))
        fan = self.first[found.term + 1] - self.first[found.term]
        work = np.bincount(found.document, fan, len(norm)) + self.n_items
        block = (np.cumsum(work) // _CELLS).astype(np.int64)
        for a, b in itertools.pairwise([*np.flatnonzero(np.diff(block, prepend=-1)), len(block)]):
            own = slice(*np.searchsorted(found.document, [a, b]))
            n = fan[own]
            at = ranges(self.first[found.term[own]], n)
            out = np.zeros((b - a) * self.n_items, np.int64)
            np.add.at(out, np.repeat(found.document[own] - a, n) * self.n_items + self.item[at], np.repeat(gain[own], n) * self.repeats[at])
            yield a, out.reshape(b - a, self.n_items)


def _best(rows: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` rows (item, doc_id, score) of each item, highest score and then lowest doc_id first."""
    rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
    return rows[np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0]) < top]


def _search(docs: DataFrame, ids: list[int], texts: list[str], top: int) -> DataFrame:
    """The best documents of each task for each item, as (item_id, doc_id, score)."""
    numbers: dict[str, int] = {}
    items: list[dict[int, int]] = []
    for text in texts:
        own: dict[int, int] = {}
        for term in filter(None, terms_of(text)):
            number = numbers.setdefault(term, len(numbers))
            own[number] = own.get(number, 0) + 1
        items.append(own)
    terms = list(numbers)
    if not terms:
        return docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    held, n_documents, n_terms = _count_terms(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, scorer = TermScanner(terms), ItemScorer(items, weights, n_documents, n_terms)
        best = np.zeros((0, 3), np.int64)
        for batch in batches:
            for at, to in chunks(batch["text"]):
                doc_id = batch["doc_id"].slice(at, to - at).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                for a, scores in scorer.scores(scanner.count(batch["text"].slice(at, to - at))):
                    least = np.partition(scores, -top, axis=0)[-top] if len(scores) > top else 0
                    document, item = np.nonzero(scores >= np.maximum(least, 1))
                    best = _best(np.vstack([best, np.column_stack([item, doc_id[a + document], scores[document, item]])]), top)
        yield pa.RecordBatch.from_arrays([pa.array(np.array(ids, np.int64)[best[:, 0]]), pa.array(best[:, 1]), pa.array(best[:, 2])],
                                         ["item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` (doc_id, text) for each
    of ``items`` (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII.  A score adds
    up, for each term of the item, repeats included, the term's rarity times its
    saturated, length-corrected count in the document.  Documents that share no
    term worth anything with an item are not ranked, so a null or empty text, an
    empty table or an item without terms gives no rows.  Equal scores rank by
    doc_id, a null one last; a repeated document row ranks each time.  An item id
    with several texts is one item with the terms of all.  Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    whole = (items.filter("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
             .agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")))
    size = whole.agg(F.sum(F.char_length("text")).alias("characters"), F.count(F.lit(1)).alias("items")).first()
    passes = max((size.characters or 0) // PASS_CHARACTERS, size["items"] // PASS_ITEMS) + 1
    found = None
    for k in range(passes):
        block = whole.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id").collect()
        part = _search(docs, [r.item_id for r in block], [r.text for r in block], top)
        found = part if found is None else found.unionByName(part)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= top)
    return ranked.select("item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")
