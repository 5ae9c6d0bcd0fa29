"""Exact SentencePiece encoding and decoding for merge-type (BPE) models.

The library merges the best-scored pair of neighbours again and again.  The
same result is found without a merge queue over the text: take the longest
piece at each place (Aho-Corasick finds all pieces in one scan), keep it only
if it is compatible with the piece before it, and otherwise try a shorter one
or step back.  Two neighbours are compatible when merging their joined text
gives the two again.  Places from which no way leads on are marked, so none is
tried twice.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
import struct
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"

#: Entries kept per Python worker for words and for pairs seen before.
CACHE_ENTRIES = 200_000

_TEXTS = 256  # texts whose ids and decoded forms a worker holds before it hands them on

#: Rank of two neighbours that make no piece.
_NO_PAIR = (float("inf"), -1)


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _replace_each_byte)


class _Cache(dict):
    """Computes missing values and starts afresh when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class PieceCodec:
    """Encodes texts to piece ids and back as the sentencepiece library does with ``model``.

    ``model`` holds the bytes of a merge-type model with byte fallback that
    leaves text as it is (identity normaliser, a space put before the text).
    """

    def __init__(self, model: bytes):
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(p.get_piece_size())
        self.begin, self.end = p.bos_id(), p.eos_id()
        self.piece = [p.id_to_piece(i) for i in ids]
        special = {i for i in ids if p.is_control(i) or p.is_unknown(i) or p.is_byte(i)}
        self.rank = {self.piece[i]: (-p.get_score(i), i) for i in ids if i not in special}
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        letters = {c for s in self.rank for c in s}
        if any(not p.is_byte(i) for i in self.bytes) or not letters <= self.rank.keys():
            raise ValueError("the model must have all byte pieces and a piece for every character it knows")
        if any(re.search(f"[^{SPACE}]{SPACE}", s) for s in self.rank):
            raise ValueError("the model must not have pieces that go on after a word")
        self.known = letters
        self.matches = ahocorasick.Automaton()
        # single characters would give the root thousands of branches, which are searched one by one
        self.letter = {c: self.rank[c][1] for c in letters}
        for s, (_, i) in self.rank.items():
            if len(s) > 1:
                self.matches.add_word(s, (len(s), i))
        self.matches.make_automaton()
        # No piece goes on from a word into the next space, nor across an unknown line end,
        # so these parts are encoded alone.
        stop = "" if "\n" in letters else "\n"
        self.parts = re.compile(f"{SPACE}*[^{SPACE}{stop}]+|{SPACE}+" + (f"|{stop}" if stop else "")).findall
        self.part_ids = _Cache(self._encode_part)
        self.fits = _Cache(self._keeps_apart)
        self.length = list(map(len, self.piece))
        # the next shorter piece that starts a piece, or -1
        self.shorter = [next((self.rank[s[:n]][1] for n in range(len(s) - 1, 0, -1) if s[:n] in self.rank), -1)
                        for s in self.piece]
        self.surface = [b"" if p.is_control(i) else " ⁇ ".encode() if p.is_unknown(i)
                        else s.replace(SPACE, " ").encode() for i, s in enumerate(self.piece)]
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        self.is_control = np.array([p.is_control(i) for i in ids])

    def merge(self, text: str) -> list[int]:
        """Ids of known characters by merging: the best-scored pair first, then the leftmost."""
        part, rank = list(text), self.rank
        after, before = [*range(1, len(part)), -1], range(-1, len(part) - 1)
        before, heap = list(before), []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (r := rank.get(part[left] + part[right])):
                heapq.heappush(heap, (r[0], left, right, len(part[left]) + len(part[right])))

        for i in range(len(part) - 1):
            offer(i, i + 1)
        while heap:
            _, left, right, length = heapq.heappop(heap)
            if not part[left] or not part[right] or len(part[left]) + len(part[right]) != length:
                continue  # one of the two has been merged since
            part[left] += part[right]
            part[right] = ""
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [rank[s][1] for s in part if s]

    def _keeps_apart(self, pair: tuple[int, ...]) -> bool:
        """Whether merging the joined text of one or two pieces gives just these pieces.

        A few characters need no queue: the lowest rank of all neighbours is looked up each time.
        """
        part, rank = list("".join(self.piece[i] for i in pair)), self.rank
        scores = [rank.get(a + b, _NO_PAIR)[0] for a, b in zip(part, part[1:])]
        while scores and (best := min(scores)) < _NO_PAIR[0]:
            k = scores.index(best)
            part[k:k + 2] = [part[k] + part[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = rank.get(part[k - 1] + part[k], _NO_PAIR)[0]
            if k < len(scores):
                scores[k] = rank.get(part[k] + part[k + 1], _NO_PAIR)[0]
        return part == [self.piece[i] for i in pair]

    def _encode_known(self, text: str) -> list[int]:
        if SPACE * 2 in text:  # runs of spaces have equal scores: only merging tells their order
            return self.merge(text)
        longest = [self.letter[c] for c in text]
        for last, (length, i) in self.matches.iter(text):
            longest[last - length + 1] = i  # a later match from the same place is longer
        failed = bytearray(len(text) + 1)
        taken: list[int] = []
        place, i = 0, longest[0]
        while True:
            while i >= 0 and (failed[place + self.length[i]] or not self.fits[(taken[-1], i) if taken else (i,)]):
                i = self.shorter[i]
            if i >= 0:
                taken.append(i)
                place += self.length[i]
                if place == len(text):
                    return taken
                i = longest[place]
            else:
                failed[place] = 1
                i = taken.pop()
                place -= self.length[i]
                i = self.shorter[i]

    def _encode_part(self, text: str) -> bytes:
        if self.known.issuperset(text):
            ids = self._encode_known(text)
        else:
            ids = []
            for is_known, run in groupby(text, self.known.__contains__):
                run = "".join(run)
                ids += self._encode_known(run) if is_known else [self.bytes[b] for b in run.encode("utf-8", "replace")]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids with begin and end ids, as little-endian unsigned 32-bit integers."""
        parts = self.parts(SPACE + text.replace(" ", SPACE)) if text else ()
        return b"".join([np.array([self.begin], "<u4").tobytes(), *map(self.part_ids.__getitem__, parts),
                         np.array([self.end], "<u4").tobytes()])

    def decode(self, ids: bytes) -> str:
        """The text of ids packed as ``encode`` packs them."""
        found = np.frombuffer(ids, "<u4")
        # a begin or end id between two byte ids keeps them apart
        runs = np.split(found, np.flatnonzero(self.is_control[found]))
        raw = [b"".join(map(self.surface.__getitem__, run.tolist())) for run in runs]
        first = next((i for i in found if self.surface[i]), None)
        if first is not None and self.piece[first].startswith(SPACE):
            k = next(k for k, part in enumerate(raw) if part)
            raw[k] = raw[k][1:]
        return "".join(part.decode("utf-8", "replace-each-byte") for part in raw)


_CODECS: dict[bytes, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The worker's codec for a model; it and its caches serve all tasks of the worker."""
    if model not in _CODECS:
        _CODECS.clear()
        _CODECS[model] = PieceCodec(model)
    return _CODECS[model]


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file, by default the merge-type model in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """``docs`` with its piece ids as binary column ``piece_ids`` (little-endian
    unsigned 32-bit integers with begin and end ids), and with ``decode`` the
    text they decode to as ``decoded``.

    A null text counts as empty, which has the begin and end ids alone.  An
    input column of one of these names is replaced.
    """
    out = max(docs.columns, key=len) + "_"  # longer than any column's name, so it is none of them
    new = [F.col(out)[c].alias(c) for c in ("piece_ids", *(["decoded"] if decode else []))]

    @F.pandas_udf("piece_ids binary, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        c = codec(model)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                ids = [c.encode(t or "") for t in batch.iloc[at:at + _TEXTS]]
                yield pd.DataFrame({"piece_ids": ids, "decoded": [c.decode(i) for i in ids] if decode else None})

    kept = [c for c in docs.columns if c not in ("piece_ids", *(["decoded"] if decode else []))]
    return docs.withColumn(out, run("text")).select(*kept, *new)
