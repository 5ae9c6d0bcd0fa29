"""Words of whole Arrow batches as numpy arrays, without a Python object per word.

A word is a run of bytes outside a separator set (white space by default).
Every word gets a 64-bit hash of its bytes, so that counting, windowing and
set work on documents is array work.  All separators are ASCII, so working on
UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240611)
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text worked on at once, unless one document is longer.
CHUNK_BYTES = 1 << 20


class _Powers:
    """Powers of the hash base and of its inverse, lengthened when a longer text comes."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + CHUNK_BYTES // 8)
            factors = np.full((2, size), [[_BASE], [_BASE_INVERSE]], np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(factors, axis=1)
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (a bijection for each seed)."""
    x = x + np.uint64((seed * _BASE + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some documents: document d has words first[d]:first[d + 1]."""

    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray  # int64, one per document and one more
    starts: np.ndarray  # int64, byte position of each word in data
    ends: np.ndarray
    data: np.ndarray  # uint8, the texts one after another
    text_first: np.ndarray  # int64, byte position of each document's text and the end

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text boundaries of an Arrow string column; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) \
        if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def split_words(data: np.ndarray, text_first: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words of the texts ``data[text_first[d]:text_first[d + 1]]``."""
    n = len(data)
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    if n:
        edge = np.zeros(n + 1, bool)
        edge[text_first] = True
        opens[1:] &= ~inside[:-1] | edge[1:n]
        closes[:-1] &= ~inside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _POWERS.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, text_first), starts, ends, data, text_first)


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents that together hold about ``most`` bytes of text, or one longer document."""
    _, first = text_buffers(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(first, first[at] + most, "right")) - 1)
        yield at, min(to, len(texts))
        at = to


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after another."""
    return np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)


def shingles(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with the boundaries of each document's runs.

    A document with fewer words, but at least one, has one run of all its words.
    """
    h, count = words.hashes, np.diff(words.first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    at = np.arange(first[-1]) - np.repeat(first[:-1], runs) + np.repeat(words.first[:-1], runs)
    length = np.repeat(np.minimum(count, size), runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        # a short document's run ends early: what follows belongs to the next text
        word = h[np.minimum(at + k, max(len(h) - 1, 0))] if len(h) else out
        out = out * np.uint64(_BASE) + np.where(k < length, word, np.uint64(k + 1))
    return mix(out, seed), first
