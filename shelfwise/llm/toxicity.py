"""Toxicity scores from a learned lexicon that also matches misspelled words.

Labelled documents give the lexicon: words, and stems that take many endings,
that stand almost only in toxic documents.  The lexicon is a trie, walked by
Levenshtein automata: a state holds all places in the trie that the letters
read so far can reach within the allowed edits.  Each find is read with the
words around it, so that quoting or reporting a word counts apart from using it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+").findall
WORD_AT = re.compile(r"[^\W\d_]+").finditer

STEM_LETTERS = (4, 5, 6, 7, 8)
CONTEXT = 60  # characters on each side that tell quotation from abuse
_QUOTES = "\"'“”„‘’«»`"
# Words that report or discuss what someone else said.
_REPORTING = re.compile(r"\b(?:said|says|called|calls|quote[ds]?|wrote|writes|term|word|words|slur|insult|means|meaning|"
                        r"dijo|palabra|dit|mot|sagte|wort)\b", re.I).search

CACHE_ENTRIES = 150_000


class FuzzyLexicon:
    """A trie of words and stems, intersected with Levenshtein automata as texts are read.

    ``terms`` are words, or stems ending in ``*``.  One edit is allowed in
    words of five letters or more and stems of six or more.
    """

    def __init__(self, terms: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[bool, int]] = {}  # node: (whether any ending may follow, edits allowed)
        for term in terms:
            stem, letters, node = term.endswith("*"), term.rstrip("*"), 0
            for c in letters:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            self.ends[node] = stem, int(len(letters) >= (6 if stem else 5))
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.start = self._state({(0, 0)})
        self.seen: dict[str, int] = {}

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The automaton state of trie places, each with the edits spent to reach it."""
        open_, best = list(places), {}
        while open_:
            node, edits = open_.pop()
            if edits < best.get(node, 2):
                best[node] = edits
                if edits < 1:  # a letter of the term is missing in the text
                    open_ += [(child, edits + 1) for child in self.next[node].values()]
        key = frozenset(best.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.sets[state]:
            places |= {(child, edits + (c != letter)) for c, child in self.next[node].items() if edits + (c != letter) <= 1}
            if edits < 1:
                places.add((node, edits + 1))
        self.moves[state][letter] = found = self._state(places)
        return found

    def _accepts(self, state: int, ended: bool) -> int:
        edits = [e for node, e in self.sets[state] if node in self.ends
                 and (ended or self.ends[node][0]) and e <= self.ends[node][1]]
        return 2 - min(edits) if edits else 0

    def match(self, word: str) -> int:
        """2 for a word of the lexicon, 1 for one with an edit, 0 for any other."""
        if word in self.seen:
            return self.seen[word]
        state, best = self.start, 0
        for letter in word:
            state = self.moves[state][letter] if letter in self.moves[state] else self._move(state, letter)
            if not self.sets[state]:
                break
            best = max(best, self._accepts(state, False))
        else:
            best = max(best, self._accepts(state, True))
        if len(self.seen) >= CACHE_ENTRIES:
            self.seen.clear()
        self.seen[word] = best
        return best


FEATURES = ["exact", "edited", "quoted", "kinds", "density"]


def _features(lexicon: FuzzyLexicon, text: str) -> list[float]:
    """How a text uses the lexicon: finds as they stand, with an edit, in quotation; their variety and density."""
    lowered = text.lower()
    words = WORD(lowered)
    hits = {w for w in set(words) if lexicon.match(w)}
    if not hits:
        return [0.0] * len(FEATURES)
    counts = [0, 0, 0]
    for m in WORD_AT(lowered):
        if m[0] in hits:
            before, after = lowered[max(0, m.start() - CONTEXT):m.start()], lowered[m.end():m.end() + CONTEXT]
            quoted = (before[-1:] in _QUOTES and after[:1] in _QUOTES and before and after) or _REPORTING(before)
            counts[2 if quoted else 2 - lexicon.match(m[0])] += 1
    return [*np.log1p(counts), np.log1p(len(hits)), np.log1p(100 * sum(counts[:2]) / len(words))]


@dataclass
class ToxicityModel:
    """The lexicon and the weights of its features; without terms every text scores 0."""

    terms: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(FEATURES)))
    intercept: float = -20.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _term_counts(labelled: DataFrame) -> DataFrame:
    """(term, toxic, n): labelled documents that hold each word and each stem."""

    def table(found: dict[tuple[str, int], int]) -> pd.DataFrame:
        return pd.DataFrame([(t, y, n) for (t, y), n in found.items()], columns=["term", "toxic", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, int], int] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                if len(found) >= CACHE_ENTRIES:
                    yield table(found)
                    found = {}
                words = {w for w in WORD((text or "").lower()) if 4 <= len(w) <= 40}
                for term in words | {w[:k] + "*" for w in words for k in STEM_LETTERS if len(w) > k}:
                    found[term, toxic] = found.get((term, toxic), 0) + 1
            yield table(found)

    return labelled.select("text", "toxic").mapInPandas(count, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))


def _choose_terms(rows: list) -> list[str]:
    """Words, and the longest stems that still cover clearly more than any one word with them."""
    bad = {r.term: r.bad for r in rows}
    stems, words = [t[:-1] for t in bad if t.endswith("*")], [t for t in bad if not t.endswith("*")]
    top = {s: max([bad[w] for w in words if w.startswith(s)], default=0) for s in stems}
    kept = [s for s in stems if bad[s + "*"] >= 1.3 * top[s]]
    kept = [s for s in kept if not any(o != s and o.startswith(s) and bad[o + "*"] >= 0.9 * bad[s + "*"] for o in kept)]
    kept = [s for s in kept if not any(o != s and s.startswith(o) for o in kept)]
    return sorted([s + "*" for s in kept] + [w for w in words if not w.startswith(tuple(kept))])


def fit(docs: DataFrame, labels: DataFrame, most_documents: int = 20_000, most_terms: int = 2_000,
        min_share: float = 0.004, precision: float = 0.95) -> ToxicityModel:
    """Learn lexicon and weights from ``labels`` (doc_id, toxic 0 or 1).

    At most ``most_documents`` labelled documents are used, chosen by a hash of
    doc_id, and at most ``most_terms`` terms.  A term must stand in
    ``min_share`` of the toxic ones (and in three), and ``precision`` is the
    least part of its documents, with both labels weighted alike, that are
    toxic.  Null labels are left out; an id with both labels counts as toxic.
    """
    chosen = (labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sizes = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_bad, n_good = sizes.get(1, 0), sizes.get(0, 0)
    if not n_bad or not n_good:
        return ToxicityModel()
    rate = F.col("bad") / n_bad
    telling = (F.col("bad") >= max(3, min_share * n_bad)) & (rate >= precision * (rate + (F.col("good") + 0.5) / n_good))
    terms = _choose_terms(_term_counts(labelled).filter(telling).orderBy(F.desc("bad"), "term").limit(most_terms).collect())

    rows = labelled.select("toxic", _features_udf(terms)("text").alias("x")).collect()
    x = np.array([r.x for r in rows], float)
    y = np.array([r.toxic for r in rows], float)
    x1 = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x1.shape[1])
    ridge = np.diag([1e-2] * x.shape[1] + [1e-6]) * len(x) * 1e-2
    for _ in range(50):  # Newton's method for logistic regression
        p = _sigmoid(x1 @ w)
        step = np.linalg.solve((x1.T * (p * (1 - p) + 1e-9)) @ x1 + ridge, x1.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return ToxicityModel(terms, w[:-1], float(w[-1]))


_LEXICONS: dict[tuple, FuzzyLexicon] = {}


def _lexicon(terms: list[str]) -> FuzzyLexicon:
    key = tuple(terms)
    if key not in _LEXICONS:
        _LEXICONS.clear()
        _LEXICONS[key] = FuzzyLexicon(terms)
    return _LEXICONS[key]


def _features_udf(terms: list[str]):
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = _lexicon(terms)
        for batch in batches:
            yield pd.Series([_features(lexicon, text or "") for text in batch])

    return features


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with column ``toxicity`` from 0 to 1, from the text alone.

    Null and empty texts have no finds and score lowest; an input column of
    that name is replaced; repeated rows get the same score.
    """
    x = _features_udf(model.terms)(F.col("text"))
    total = F.aggregate(F.zip_with(x, F.array(*[F.lit(float(w)) for w in model.weights]), lambda a, w: a * w),
                        F.lit(model.intercept), lambda t, v: t + v)
    return docs.withColumn("toxicity", 1 / (1 + F.exp(-total)))
