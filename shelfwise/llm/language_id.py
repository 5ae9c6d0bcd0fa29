"""The language of every word and document, by a linear-chain conditional random field.

Each word is scored for each language by its letter groups, those at its start
and end among them, and by a lexicon of words that one language owns.  Learned
transitions link neighbouring words, and the forward-backward algorithm gives
each word's probabilities in its whole text, so that passages in a second
language stand out.  A document has the language of most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import Words, chunks, mix, ranges, split_words, text_buffers

GROUPS = (2, 3, 4)  # bytes per letter group, counting the gap before and after a word
BUCKETS = 1 << 16
RUN_WORDS = 64  # consecutive words that one labelled document lends to training
UNKNOWN = "und"

# ASCII letters, in lower case, and all bytes beyond ASCII make words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))

OUTPUT = "doc_id long, language string, score double, runs array<struct<language:string,words:int>>"


def language_words(texts: pa.Array) -> Words:
    """The words of each text, with a gap before and after every text."""
    data, first = text_buffers(texts)
    raw = data.tobytes().translate(_LETTERS)
    joined = b" " + b"".join([raw[a:b] + b" " for a, b in zip(first[:-1].tolist(), first[1:].tolist())])
    return split_words(np.frombuffer(joined, np.uint8), first + np.arange(len(first)) + 1)


@dataclass
class Features:
    """Features of different words: word w has indices[first[w]:first[w + 1]]."""

    indices: np.ndarray
    first: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights.take(self.indices, axis=0), self.first[:-1]) if len(self.indices) else np.zeros((0, weights.shape[1]))


def word_features(words: Words, at: np.ndarray, lexicon: tuple[np.ndarray, np.ndarray]) -> Features:
    """Features of the words numbered ``at``: hashed letter groups, and the language that owns the word."""
    start, length = words.starts[at] - 1, words.ends[at] - words.starts[at] + 2
    counts = [np.maximum(length - size + 1, 0) for size in GROUPS]
    first = np.concatenate([[0], np.cumsum(sum(counts) + 1)])
    out, place = np.zeros(first[-1], np.int64), first[:-1].copy()
    for size, count in zip(GROUPS, counts):
        begins, code = ranges(start, count), np.uint64(size)
        for k in range(size):
            code = code * np.uint64(257) + words.data[begins + k]
        out[ranges(place, count)] = mix(code) >> np.uint64(48)
        place += count
    known, owner = lexicon
    found = np.minimum(np.searchsorted(known, words.hashes[at]), max(len(known) - 1, 0))
    owned = known[found] == words.hashes[at] if len(known) else np.zeros(len(at), bool)
    out[place] = BUCKETS + np.where(owned, owner[found] if len(known) else 0, -1) + 1
    return Features(out, first)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward values (words x languages) of many texts laid end to end.

    ``opens`` marks the first word of every text, which the one before does not
    touch.  The whole row of words is cut into equal blocks that advance side by
    side; each block's transfer matrix first gives the values at its edges, so
    that a long text takes no more steps than short ones, and all results are exact.
    """
    n, k = scores.shape
    steps = max(1, int(n**0.5))
    blocks = -(-n // steps)
    emit, begin = np.ones((blocks * steps, k)), np.ones(blocks * steps, bool)
    emit[:n] = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60))
    begin[:n] = opens
    emit = np.ascontiguousarray(emit.reshape(blocks, steps, k).transpose(1, 2, 0))  # steps x languages x blocks
    begin = [np.flatnonzero(column) for column in begin.reshape(blocks, steps).T]
    link = np.exp(transitions)

    def move(v: np.ndarray, matrix: np.ndarray, free: np.ndarray) -> np.ndarray:
        """One word on, for all blocks; where a text begins, any language may follow any."""
        out = matrix @ v
        if len(free):
            out[..., free] = v[..., free].sum(axis=-2, keepdims=True)
        return out

    transfer = np.repeat(np.eye(k)[:, :, None], blocks, axis=2)  # from language x to language x block
    for t in range(steps):
        transfer = move(transfer, link.T, begin[t]) * emit[t]
        if t % 4 == 3:
            transfer /= transfer.sum(axis=(0, 1))
    left, right = np.ones((k, blocks)), np.ones((k, blocks))
    for i in range(1, blocks):
        left[:, i] = left[:, i - 1] @ transfer[:, :, i - 1]
        left[:, i] /= left[:, i].sum()
        right[:, -i - 1] = transfer[:, :, -i] @ right[:, -i]
        right[:, -i - 1] /= right[:, -i - 1].sum()

    forward, backward = np.empty_like(emit), np.empty_like(emit)
    for t in range(steps):
        left = move(left, link.T, begin[t]) * emit[t]
        left /= left.sum(axis=0)
        forward[t] = left
    for t in range(steps - 1, -1, -1):
        right /= right.sum(axis=0)
        backward[t] = right
        right = move(right * emit[t], link, begin[t])
    flat = lambda v: v.transpose(2, 0, 1).reshape(-1, k)[:n]
    return flat(forward), flat(backward)


@dataclass
class LanguageModel:
    """Weights per feature and language, transitions, and the lexicon; without languages every text is ``und``."""

    languages: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS + 1, 0), np.float32))
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    lexicon: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.zeros(0, np.uint64), np.zeros(0, np.int64)))

    def probabilities(self, words: Words) -> np.ndarray:
        """Each word's probability of each language, given its whole text."""
        _, at, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        scores = word_features(words, at, self.lexicon).sums(self.weights)[of]
        forward, backward = forward_backward(scores.astype(float), self.transitions, _opens(words))
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)


def _opens(words: Words) -> np.ndarray:
    opens = np.zeros(len(words.hashes), bool)
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    return opens


def _own_words(hashes: np.ndarray, label: np.ndarray, document: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Words that stand in five sampled documents or more, nine tenths of them in one language, and that language."""
    known, of = np.unique(hashes, return_inverse=True)
    seen = np.unique(np.stack([of, document, label]), axis=1)
    counts = np.bincount(seen[0] * k + seen[2], minlength=len(known) * k).reshape(-1, k)
    own = (counts.sum(axis=1) >= 5) & (counts.max(axis=1) >= 0.9 * counts.sum(axis=1))
    return known[own], counts[own].argmax(axis=1)


def _sample(docs: DataFrame, label: str, per_language: int, most_languages: int) -> list:
    """(language, text): a run of words from each of the chosen documents, at a place set by a hash."""
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("string").alias("language"), "text"
                         ).filter("doc_id is not null and language is not null and text is not null")
    counts = marked.groupBy("language").count().orderBy(F.desc("count"), "language").limit(most_languages)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) / 1_000_000_007

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in chunks(batch["text"]):
                words, part = language_words(batch["text"].slice(at, to - at)), batch.slice(at, to - at)
                spare = np.maximum(np.diff(words.first) - RUN_WORDS, 0)
                start = words.first[:-1] + (mix(part["doc_id"].to_numpy().astype(np.uint64)) % (spare + 1).astype(np.uint64)).astype(np.int64)
                end = np.minimum(start + RUN_WORDS, words.first[1:])
                text = [words.data[words.starts[a]:words.ends[b - 1]].tobytes().decode(errors="replace") if b > a else None
                        for a, b in zip(start.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays([part["language"], pa.array(text, pa.string())], ["language", "text"])

    picked = marked.join(F.broadcast(counts), "language").filter(part * F.col("count") < per_language)
    return picked.select("doc_id", "language", "text").mapInArrow(runs, "language string, text string").filter("text is not null").collect()


def fit(docs: DataFrame, label: str = "lang", per_language: int = 600, most_languages: int = 100,
        rounds: int = 20, seed: int = 5) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text and their language in column ``label``).

    A bounded sample is enough: ``RUN_WORDS`` consecutive words of about
    ``per_language`` documents, chosen by a hash of doc_id, for each of the
    ``most_languages`` most frequent languages.  Runs of different documents are
    laid end to end, so that the transitions learn how texts change language.
    Rows with a null id, text or language are left out.
    """
    rows = sorted(_sample(docs, label, per_language, most_languages))
    languages = sorted({r.language for r in rows})
    if not languages:
        return LanguageModel()
    k = len(languages)
    order = np.random.default_rng(seed).permutation(len(rows))
    words = language_words(pa.array([rows[i].text for i in order], pa.string()))
    document = words.document_of_word()
    label_of = np.array([languages.index(rows[i].language) for i in order])[document]
    lexicon = _own_words(words.hashes, label_of, document, k)
    _, at, of = np.unique(words.hashes, return_index=True, return_inverse=True)
    features = word_features(words, at, lexicon)
    owner = np.repeat(np.arange(len(at)), np.diff(features.first))
    opens = np.zeros(len(of), bool)
    opens[words.first[:-1:16]] = True  # sixteen runs make one training text

    weights, transitions = np.zeros((BUCKETS + k + 1, k)), np.zeros((k, k))
    steps = np.full_like(weights, 1.0), np.full_like(transitions, 1.0)
    inner = ~opens[1:]
    observed = np.bincount(label_of[:-1][inner] * k + label_of[1:][inner], minlength=k * k).reshape(k, k)
    for _ in range(rounds):  # gradient ascent on the likelihood, with a step size per weight
        scores = features.sums(weights)[of]
        forward, backward = forward_backward(scores, transitions, opens)
        both = forward * backward
        excess = -both / both.sum(axis=1, keepdims=True)
        excess[np.arange(len(of)), label_of] += 1
        per_word = np.column_stack([np.bincount(of, excess[:, j], len(at)) for j in range(k)])
        rise = np.column_stack([np.bincount(features.indices, per_word[owner, j], len(weights)) for j in range(k)]) - 0.1 * weights
        ahead = backward[1:] * np.exp(scores[1:] - scores[1:].max(axis=1, keepdims=True))
        pairs = (forward[:-1, :, None] * np.exp(transitions) * ahead[:, None, :])[inner]
        turn = observed - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0) - 0.1 * transitions
        for value, gradient, total in ((weights, rise, steps[0]), (transitions, turn, steps[1])):
            total += gradient**2
            value += 0.5 * gradient / np.sqrt(total)
    return LanguageModel(languages, weights.astype(np.float32), transitions, lexicon)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, language, score, runs) of every row of ``docs`` (doc_id, text).

    ``language`` is the one with the largest expected part of the words and
    ``score`` that part; ``runs`` lists the passages of words in one language, in
    order.  Without any letter, as in null and empty texts, the language is
    ``und``, the score 0 and there are no runs.  Other columns are left out.
    """
    names = pa.array([*model.languages, UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in chunks(batch["text"]):
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *_label(part["text"], model, names)], ["doc_id", "language", "score", "runs"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, OUTPUT)


def _label(texts: pa.Array, model: LanguageModel, names: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    words = language_words(texts)
    count = np.diff(words.first)
    # words of bytes beyond ASCII alone may be signs
    ascii_letter = np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data <= 122))])
    bounds = words.text_first
    lettered = ascii_letter[bounds[1:]] > ascii_letter[bounds[:-1]]
    for i in np.flatnonzero(~lettered & (count > 0)):
        lettered[i] = any(map(str.isalpha, texts[i].as_py()))
    k = len(model.languages)
    lettered &= k > 0
    best, score = np.full(len(count), k), np.zeros(len(count))
    runs = pa.ListArray.from_arrays(pa.array(np.zeros(len(count) + 1, np.int32)), pa.StructArray.from_arrays(
        [pa.array([], pa.string()), pa.array([], pa.int32())], ["language", "words"]))
    if lettered.any():
        chances = model.probabilities(words)
        total = np.vstack([np.zeros(k), np.cumsum(chances, axis=0)])
        share = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(count, 1)[:, None]
        best, score = np.where(lettered, share.argmax(axis=1), k), np.where(lettered, np.clip(share.max(axis=1), 0, 1), 0.0)
        kept = lettered[words.document_of_word()]
        label, opens = chances.argmax(axis=1)[kept], _opens(words)[kept]
        starts = np.flatnonzero(np.append(True, label[1:] != label[:-1]) | opens)
        lengths = np.diff(np.append(starts, len(label)))
        ends = np.concatenate([[0], np.cumsum(np.where(lettered, count, 0))])
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends).astype(np.int32)), pa.StructArray.from_arrays(
            [names.take(pa.array(label[starts])), pa.array(lengths.astype(np.int32))], ["language", "words"]))
    return names.take(pa.array(best)), pa.array(score), runs
