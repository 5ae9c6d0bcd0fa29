"""Scores from an n-gram model that is counted, stored and queried in shards.

Words are 64-bit hashes, and a shard holds a range of them, so counting and
scoring both move compact runs of many documents to the shards, never one row
per word.  A shard's trie has two levels: its words as an Elias-Fano sequence
with monotone pointers to their contexts, and the contexts with quantised
smoothed probabilities.  A context is the hash of the word before, folded into
``CONTEXTS`` classes; it is looked up among the contexts of its word alone.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import Words, chunks, lower_ascii, mix, split_words, text_buffers
from shelfwise.sources.tables import materialise, release

CONTEXTS = 1 << 16
#: Bytes of text in one run; bounds a worker's memory.
RUN_BYTES = 8_000_000
#: Bytes of text per shard, and runs merged or scored together in one group.
SHARD_BYTES = 20_000_000
FAN_IN = 16
#: Tokens scored in one group, about.
GROUP_TOKENS = 8_000_000

END = mix(np.array([1], np.uint64), 99)[0]  # the token that ends every text
DISCOUNT = 0.75
_STEP = 0.05  # decades between two quantised probabilities


def pack_increasing(values: np.ndarray) -> bytes:
    """A non-decreasing sequence of 64-bit values by Elias and Fano.

    The low bits of each value are stored as they are; the high bits as one
    unary number per value, together two bits each.
    """
    n, top = len(values), int(values[-1]) if len(values) else 0
    low = max(0, (top // max(n, 1)).bit_length() - 1)
    ones = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low]
    return np.array([n, low, len(high)], "<i8").tobytes() + np.packbits(high).tobytes() + np.packbits(bits).tobytes()


def unpack_increasing(data: np.ndarray) -> tuple[np.ndarray, int]:
    """The values of ``pack_increasing`` at the start of ``data``, and the bytes they take."""
    n, low, size = np.frombuffer(data[:24].tobytes(), "<i8").tolist()
    split, end = 24 + (size + 7) // 8, 24 + (size + 7) // 8 + (n * low + 7) // 8
    high = np.flatnonzero(np.unpackbits(data[24:split], count=size)) - np.arange(n)
    bits = np.zeros((n, 64), np.uint8)
    bits[:, :low] = np.unpackbits(data[split:end], count=n * low).reshape(n, low)
    lows = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel() if n else np.zeros(0, np.uint64)
    return (high.astype(np.uint64) << np.uint64(low)) | lows, end


def _planes(values: np.ndarray) -> bytes:
    """Integers byte plane by byte plane, which Spark's compression shortens."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class ShardTrie:
    """Two memory-mapped levels: words with pointers, contexts with probabilities."""

    @staticmethod
    def pack(words: np.ndarray, counts: np.ndarray, n_contexts: np.ndarray, contexts: np.ndarray, logs: np.ndarray) -> bytes:
        """``logs`` holds log10 of the smoothed probabilities of all ``contexts``, word by word."""
        pointers = np.concatenate([[0], np.cumsum(n_contexts)]).astype(np.uint64)
        quantised = np.clip(np.round(-logs / _STEP), 0, 255).astype(np.uint8)
        return b"".join([pack_increasing(words), pack_increasing(np.cumsum(counts).astype(np.uint64)),
                         pack_increasing(pointers), contexts.astype("<u2").tobytes(), quantised.tobytes()])

    def __init__(self, packed: bytes):
        with tempfile.TemporaryFile() as file:  # the map outlives the name, so nothing stays on disk
            file.write(packed)
            file.flush()
            data = np.memmap(file, np.uint8, "r") if packed else np.zeros(0, np.uint8)
        self.words, at = unpack_increasing(data)
        totals, size = unpack_increasing(data[at:])
        self.counts = np.diff(totals.astype(np.int64), prepend=0)
        pointers, size2 = unpack_increasing(data[at + size:])
        self.pointers, at = pointers.astype(np.int64), at + size + size2
        n = int(self.pointers[-1])
        self.contexts, self.quantised = data[at:at + 2 * n].view("<u2"), data[at + 2 * n:at + 3 * n]
        # a context is searched for among those of its word: the word's rank goes before it
        self._places = (np.repeat(np.arange(len(self.words)), np.diff(self.pointers)) << 16) | self.contexts

    def find(self, words: np.ndarray) -> np.ndarray:
        """The rank of each word in this shard, or -1."""
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        return np.where(self.words[at] == words, at, -1) if len(self.words) else np.full(len(words), -1)

    def log_probability(self, ranks: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """log10 of the stored probability of each word after each context, or 1 if none is stored."""
        keys = (ranks << 16) | contexts
        if not len(self._places):
            return np.ones(len(keys))
        at = np.minimum(np.searchsorted(self._places, keys), len(self._places) - 1)
        return np.where((ranks >= 0) & (self._places[at] == keys), -_STEP * self.quantised[at], 1.0)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens (words and one end per text), the context class of each, and its document."""
    count = np.diff(words.first)
    document = np.repeat(np.arange(len(count)), count + 1)
    tokens = np.full(len(document), END, np.uint64)
    tokens[np.arange(len(words.hashes)) + words.document_of_word()] = words.hashes
    before = np.concatenate([[np.uint64(0)], tokens[:-1]])  # a text starts after an end
    return tokens, (mix(before, 5) % np.uint64(CONTEXTS)).astype(np.uint16), document


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents in runs of about RUN_BYTES of text, with their tokens, contexts and documents."""
    rows, parts, size, n = [], [], 0, 0

    def run():
        return pa.Table.from_batches(rows), *map(np.concatenate, zip(*parts))

    for batch in batches:
        for at, to in chunks(batch["text"]):
            part = batch.slice(at, to - at)
            data, first = text_buffers(part["text"])
            tokens, contexts, document = _tokens(split_words(lower_ascii(data), first))
            parts.append((tokens, contexts, document + n))
            rows.append(part.drop_columns(["text"]))
            size, n = size + len(data), n + len(part)
            if size >= RUN_BYTES or n > 60_000:
                yield run()
                rows, parts, size, n = [], [], 0, 0
    if rows:
        yield run()


def _shard_bounds(tokens: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range of word hashes starts in sorted tokens."""
    edges = np.array([(s << 64) // shards for s in range(shards)], np.uint64)
    return np.append(np.searchsorted(tokens, edges), len(tokens))


def _pack_counts(shard: int, part: int, words: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> dict:
    """One row of n-gram counts; ``words`` and ``contexts`` are sorted and without repeats."""
    starts = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.zeros(0, np.int64)
    return {"shard": shard, "part": part, "words": _planes(np.diff(words[starts], prepend=np.uint64(0))),
            "sizes": _planes(np.diff(np.append(starts, len(words))).astype(np.uint32)),
            "contexts": contexts.astype(np.uint16).tobytes(), "counts": _planes(counts.astype(np.uint64))}


_COUNTS = "shard int, part int, words binary, sizes binary, contexts binary, counts binary"


def _unpack_counts(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = np.repeat(np.cumsum(_from_planes(row.words, np.uint64), dtype=np.uint64), _from_planes(row.sizes, np.uint32))
    return words, np.frombuffer(row.contexts, np.uint16), _from_planes(row.counts, np.uint64)


def _sum_counts(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray | None) -> tuple:
    order = np.argsort(contexts, kind="stable")
    order = order[np.argsort(words[order], kind="stable")]
    words, contexts = words[order], contexts[order]
    starts = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])))
    total = np.diff(np.append(starts, len(words))) if counts is None else np.add.reduceat(counts[order], starts)
    return words[starts], contexts[starts], total


def _count(docs: DataFrame, shards: int) -> DataFrame:
    """N-gram counts of the training documents, one row per shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, contexts, _ in _runs(batches):
            words, contexts, total = _sum_counts(tokens, contexts, None)
            bounds, part = _shard_bounds(words, shards), int(mix(tokens[:1] + np.uint64(len(tokens)))[0] >> np.uint64(33))
            yield pa.RecordBatch.from_pylist([_pack_counts(s, part, words[a:b], contexts[a:b], total[a:b])
                                              for s, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b], _COUNTS_ARROW)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpack_counts(r) for r in rows.itertuples()]
        words, contexts, total = _sum_counts(*map(np.concatenate, zip(*parts)))
        return pd.DataFrame([_pack_counts(int(rows["shard"].iloc[0]), int(rows["part"].iloc[0]), words, contexts, total)])

    counts = materialise(docs.filter("not held_out").mapInArrow(count, _COUNTS), "ngram-counts")
    most = counts.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    while most > 1:  # merge at most about FAN_IN rows at a time, however many there are
        groups = -(-most // FAN_IN)
        parts = counts.withColumn("part", F.pmod(F.hash("part"), F.lit(groups)))
        merged = materialise(parts.groupBy("shard", "part").applyInPandas(merge, _COUNTS), "ngram-counts")
        release(counts)
        counts, most = merged, groups
    return counts


_COUNTS_ARROW = pa.schema([("shard", pa.int32()), ("part", pa.int32()), *[(c, pa.binary()) for c in ("words", "sizes", "contexts", "counts")]])


def _context_totals(counts: DataFrame, min_count: int) -> tuple[int, int, np.ndarray, np.ndarray]:
    """All tokens, distinct tokens, and per context class its tokens and the mass kept for stored n-grams."""

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, kept, distinct = np.zeros(CONTEXTS), np.zeros(CONTEXTS), 0
        for batch in batches:
            for row in batch.itertuples():
                words, contexts, n = _unpack_counts(row)
                tokens += np.bincount(contexts, n, CONTEXTS)
                kept += np.bincount(contexts, np.where(n >= min_count, n - DISCOUNT, 0), CONTEXTS)
                distinct += int((words[1:] != words[:-1]).sum()) + 1
        yield pd.DataFrame({"context": [*range(CONTEXTS), -1], "tokens": [*tokens, distinct], "kept": [*kept, 0.0]})

    rows = (counts.mapInPandas(total, "context int, tokens double, kept double").groupBy("context")
            .agg(F.sum("tokens").alias("tokens"), F.sum("kept").alias("kept")).toPandas().set_index("context"))
    rows = rows.reindex(range(-1, CONTEXTS), fill_value=0.0)
    tokens = rows["tokens"].to_numpy()
    return int(tokens[1:].sum()), int(tokens[0]), tokens[1:], rows["kept"].to_numpy()[1:]


def score_documents(docs: DataFrame, min_count: int = 2) -> DataFrame:
    """log10 probabilities of whole texts under a model of the documents not held out.

    ``docs`` has doc_id, text and held_out.  A-Z is lowered; tokens are runs
    without white space and one end per text, so null and empty texts have one
    token.  Returns, per row: doc_id, held_out, n_tokens, n_known (seen in
    training), train_tokens, base_score (add-one unigram) and score: each
    token after the one before it, by absolute discounting over n-grams seen
    ``min_count`` times or more, falling back to the add-one unigram.  Without
    training documents every token counts as unseen.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1
    counts = _count(docs, shards)
    n, distinct, tokens, kept = _context_totals(counts, min_count)
    back_off = 1 - kept / np.maximum(tokens, 1)
    unigram = lambda c: (c + 1) / (n + distinct + 1)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, contexts, total = _unpack_counts(row)
                starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
                count, stay = np.add.reduceat(total, starts), total >= min_count
                of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
                p = (total - DISCOUNT) / tokens[contexts] + back_off[contexts] * unigram(count[of].astype(float))
                yield pd.DataFrame({"shard": [row.shard], "salts": [int(total.sum() // GROUP_TOKENS) + 1], "trie": [ShardTrie.pack(
                    words[starts], count, np.add.reduceat(stay.astype(np.int64), starts), contexts[stay], np.log10(p[stay]))]})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, (rows, words, contexts, document) in enumerate(_runs(batches)):
            order = np.argsort(words, kind="stable")  # documents stay in order within a word
            words, contexts, document = words[order], contexts[order], document[order].astype(np.uint32)
            bounds, run = _shard_bounds(words, shards), (TaskContext.get().partitionId() << 32) + k
            ids = rows["doc_id"].combine_chunks()
            # the run's own documents travel along in groups below 0
            asked = [{"run": run, "shard": -1 - run % shards, "words": ids.fill_null(0).to_numpy().tobytes(),
                      "sizes": np.array(ids.is_null()).tobytes(), "contexts": np.array(rows["held_out"]).tobytes(), "documents": b""}]
            for shard, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if a < b:
                    row = _pack_counts(shard, 0, words[a:b], contexts[a:b], np.zeros(0, np.uint64))
                    asked.append({"run": run, **{c: row[c] for c in ("shard", "words", "sizes", "contexts")},
                                  "documents": _planes(np.diff(document[a:b], prepend=np.uint32(0)))})
            yield pa.RecordBatch.from_pylist(asked, pa.schema(
                [("run", pa.int64()), ("shard", pa.int32()), *[(c, pa.binary()) for c in ("words", "sizes", "contexts", "documents")]]))

    def answer(asked: pd.DataFrame, tries: pd.DataFrame) -> pd.DataFrame:
        if len(asked) and asked["shard"].iloc[0] < 0:
            return asked.rename(columns={"words": "a", "sizes": "b", "contexts": "c"}).assign(d=None)[["run", "a", "b", "c", "d"]]
        trie = ShardTrie(tries["trie"].iloc[0] if len(tries) else ShardTrie.pack(*[np.zeros(0, np.uint64)] * 5))
        out = []
        for row in asked.itertuples():
            words = np.cumsum(_from_planes(row.words, np.uint64), dtype=np.uint64)
            sizes, contexts = _from_planes(row.sizes, np.uint32), np.frombuffer(row.contexts, np.uint16)
            document = np.cumsum(_from_planes(row.documents, np.uint32), dtype=np.uint32)
            ranks = trie.find(words)
            count = np.repeat(np.where(ranks >= 0, trie.counts[ranks] if len(trie.counts) else 0, 0), sizes)
            alone = unigram(count.astype(float))
            stored = trie.log_probability(np.repeat(ranks, sizes), contexts.astype(np.int64))
            score = np.where(stored <= 0, stored, np.log10(back_off[contexts] * alone))
            total = np.bincount(document)
            here = np.flatnonzero(total)
            sums = [np.bincount(document, x)[here] for x in (count > 0, np.log10(alone), score)]
            out.append((row.run, here.astype(np.uint32).tobytes(), total[here].astype(np.uint32).tobytes(),
                        sums[0].astype(np.uint32).tobytes(), np.stack(sums[1:]).tobytes()))
        return pd.DataFrame(out, columns=["run", "a", "b", "c", "d"])

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        documents = parts[parts["d"].isna()].iloc[0]
        ids = pd.array(np.frombuffer(documents["a"], np.int64), "Int64")
        ids[np.frombuffer(documents["b"], bool)] = pd.NA
        found, sums = np.zeros((2, len(ids)), np.int64), np.zeros((2, len(ids)))
        for row in parts[parts["d"].notna()].itertuples():
            here = np.frombuffer(row.a, np.uint32)
            found[:, here] += np.stack([np.frombuffer(row.b, np.uint32), np.frombuffer(row.c, np.uint32)])
            sums[:, here] += np.frombuffer(row.d).reshape(2, -1)
        return pd.DataFrame({"doc_id": ids, "held_out": np.frombuffer(documents["c"], bool), "n_tokens": found[0],
                             "n_known": found[1], "train_tokens": n, "base_score": sums[0], "score": sums[1]})

    tries = materialise(counts.mapInPandas(build, "shard int, salts int, trie binary"), "ngram-tries")
    release(counts)
    # a word in a large part of all texts makes its shard large: such a shard's trie serves several groups
    salts = tries.select("shard", "salts")
    asked = (docs.mapInArrow(ask, "run long, shard int, words binary, sizes binary, contexts binary, documents binary")
             .join(salts, "shard", "left").withColumn("salt", F.pmod(F.hash("run"), F.coalesce("salts", F.lit(1)))).drop("salts"))
    tries = tries.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    answers = asked.groupBy("shard", "salt").cogroup(tries.groupBy("shard", "salt")).applyInPandas(
        answer, "run long, a binary, b binary, c binary, d binary")
    return answers.groupBy("run").applyInPandas(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
