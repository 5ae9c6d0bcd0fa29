"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

Each rule compares one measure of a text with a cutoff.  Cutoffs are tried from
the most lenient to the strictest on labelled documents that were held out.  A
cutoff stands when the exact binomial upper bound on the share of good documents
it rejects stays within the rule's part of the allowed risk.  Every stratum has
cutoffs of its own, and the confidence is divided over all strata and rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import with_row_key
from shelfwise.llm.words import WHITE_SPACE, chunks, mix, shingles, split_words, text_buffers

REPEAT_WORDS = 8
_LINE_ENDS = np.arange(256) == ord("\n")
_SYMBOLS = np.isin(np.arange(256), [*b"#*$%&|<>"])
_MARKS = np.isin(np.arange(256), [*b"!?"])
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_upper"]

# Each rule's measure and its cutoffs from lenient to strict; a document above the cutoff is rejected.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols_per_word": ("n_symbols / greatest(n_words, 1)", [3, 2, 1, 0.5, 0.3, 0.2, 0.1]),
    "marks_per_word": ("n_marks / greatest(n_words, 1)", [3, 2, 1, 0.5, 0.3, 0.2, 0.1]),
    "upper_share": ("n_upper / greatest(word_chars, 1)", [0.9, 0.7, 0.5, 0.4, 0.3, 0.2]),
    "duplicate_lines_per_word": ("n_dup_lines / greatest(n_words, 1)", [0.3, 0.2, 0.1, 0.05, 0.03]),
    "repeated_words_share": ("n_repeat_words / greatest(n_words, 1)", [0.3, 0.25, 0.2, 0.15, 0.1, 0.05]),
    "word_length": ("word_chars / greatest(n_words, 1)", [40, 30, 20, 15, 12, 10]),
}


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[first])


def _measure(texts: pa.Array) -> list[np.ndarray]:
    data, first = text_buffers(texts)
    words = split_words(data, first)
    n_words, document = np.diff(words.first), words.document_of_word()
    characters = _per_text(((data & 0xC0) != 0x80) & ~WHITE_SPACE[data], first)
    lines = split_words(data, first, _LINE_ENDS)
    inside = np.concatenate([[0], np.cumsum(~WHITE_SPACE[data])])
    full = inside[lines.ends] > inside[lines.starts]
    of_line = lines.document_of_word()[full]
    distinct = np.unique(np.stack([of_line.astype(np.uint64), lines.hashes[full]]), axis=1)[0].astype(np.int64)
    n = len(texts)
    repeated_lines = np.bincount(of_line, minlength=n) - np.bincount(distinct, minlength=n)
    windows, bounds = shingles(words, REPEAT_WORDS)
    of_window = np.repeat(np.arange(n), np.diff(bounds))
    at = np.arange(len(windows)) - bounds[of_window] + words.first[of_window]
    long_enough = n_words[of_window] >= REPEAT_WORDS
    keys, at = mix(windows[long_enough] ^ mix(of_window[long_enough].astype(np.uint64))), at[long_enough]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + REPEAT_WORDS, -1)
    covered = np.bincount(document[np.cumsum(cover)[:-1] > 0], minlength=n)
    return [n_words, characters, _per_text(_SYMBOLS[data], first), repeated_lines, covered,
            _per_text(_MARKS[data], first), _per_text(_UPPER[data], first)]


def measures(docs: DataFrame) -> DataFrame:
    """(doc_id, _text_hash, stratum, measures) of every row.

    ``docs`` has doc_id, text and stratum.  Words are runs without white space;
    word_chars counts their characters; n_dup_lines lines with a word that
    equal an earlier line; n_repeat_words words in eight-word windows found
    twice or more in the text.  Null and empty texts have none of any.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in chunks(batch["text"]):
                part = batch.slice(at, to - at)
                found = [pa.array(m.astype(np.int64)) for m in _measure(part["text"])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["_text_hash"], part["stratum"], *found],
                                                 ["doc_id", "_text_hash", "stratum", *_MEASURES])

    rows = with_row_key(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                    F.coalesce(F.col("stratum").cast("string"), F.lit("")).alias("stratum")))
    return rows.mapInArrow(run, "doc_id long, _text_hash long, stratum string, " + ", ".join(f"{m} long" for m in _MEASURES))


def upper_bound(rejected: int, n: int, error: float) -> float:
    """The exact upper confidence bound on a probability seen ``rejected`` times in ``n``.

    It is the probability under which seeing no more than that has chance ``error``.
    """
    if rejected >= n:
        return 1.0
    i = np.arange(1, rejected + 1)
    choose = np.concatenate([[0.0], np.cumsum(np.log(n - i + 1) - np.log(i))])
    low, high = rejected / n, 1.0
    for _ in range(60):
        p = (low + high) / 2
        terms = choose + np.arange(rejected + 1) * np.log(p) + (n - np.arange(rejected + 1)) * np.log1p(-p)
        chance = np.exp(terms - terms.max()).sum() * np.exp(terms.max())
        low, high = (p, high) if chance > error else (low, p)
    return high


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> dict[tuple[str, str], float]:
    """{(stratum, rule): cutoff} from ``labels`` (doc_id, quality 0 or 1).

    With confidence 1 - ``error``, the rules together reject at most the share
    ``risk`` of good documents in every stratum.  A rule without a cutoff that
    can be shown safe, for want of labels or because good documents look the
    same, is left out.  Documents with a null or contradictory label don't count.
    """
    known = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id"))
    above = [F.count(F.when(F.expr(measure) > cutoff, 1)).alias(f"{rule}:{k}")
             for rule, (measure, cutoffs) in RULES.items() for k, cutoff in enumerate(cutoffs)]
    # one small row per stratum
    strata = measured.join(known, "doc_id").groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *above).collect()
    chosen: dict[tuple[str, str], float] = {}
    for row in strata:
        for rule, (_, cutoffs) in RULES.items():
            for k, cutoff in enumerate(cutoffs):  # a fixed order: testing stops at the first that fails
                if upper_bound(row[f"{rule}:{k}"], row["n"], error / len(RULES) / len(strata)) > risk / len(RULES):
                    break
                chosen[row["stratum"], rule] = float(cutoff)
    return chosen


def passes(cutoffs: dict[tuple[str, str], float]) -> Column:
    """Whether a measured document is within all cutoffs of its stratum."""
    verdict = F.lit(True)
    for (stratum, rule), cutoff in cutoffs.items():
        verdict = verdict & ~((F.col("stratum") == stratum) & (F.expr(RULES[rule][0]) > cutoff))
    return verdict
