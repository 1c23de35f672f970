"""Vectorised views of text columns inside Arrow tasks.

A task receives its texts as Arrow string columns. ``text_blocks`` cuts them
into blocks of at most 256 texts and about one megabyte, so that the arrays of
one block stay in the processor's cache, and ``TextBlock`` offers the words,
lines and fingerprints of a block as numpy arrays. Nothing here knows Spark.

Fingerprints are 64-bit polynomial hashes of UTF-8 bytes, scrambled at the end,
and the same in every process. Where texts must be told apart inside a block,
the block's text number takes the top 8 bits and the fingerprint the other 56.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_TEXTS = 256
BLOCK_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x = x * _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for exponents 0 to n."""
    if len(_powers["up"]) <= n:
        size = max(BLOCK_BYTES + 1, n + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each slice between neighbouring ``offsets``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class TextBlock:
    """A few texts lying one after the other in one byte array.

    ``offsets`` has one more entry than there are texts. A null text is empty.
    ``separators`` marks the bytes that end words; ``lower`` folds A-Z first.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int = 0,
                 separators: np.ndarray = WHITE_SPACE, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets
        self.first = first
        self.n = len(offsets) - 1
        self._prefix = None
        word = ~separators[self.data]
        self.is_word = word
        starts, ends = word.copy(), word.copy()
        if len(word):
            starts[1:] &= ~word[:-1]
            ends[:-1] &= ~word[1:]
            inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(word))]
            starts[inner] = word[inner]
            ends[inner - 1] = word[inner - 1]
        self.word_starts = np.flatnonzero(starts)
        self.word_ends = np.flatnonzero(ends) + 1
        #: Position of each text's first word in the word arrays, and the end.
        self.word_offsets = np.searchsorted(self.word_starts, offsets)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of the byte slices ``starts`` to ``ends``."""
        up, down = _power_tables(len(self.data))
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[self.data] * up[: len(self.data)], out=self._prefix[1:])
        return scramble((self._prefix[ends] - self._prefix[starts]) * down[starts])

    def words(self) -> np.ndarray:
        """Fingerprints of all words, text after text."""
        return self.fingerprints(self.word_starts, self.word_ends)

    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def text_of_words(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(self.n), self.word_counts())

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def chained(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of all runs of ``length`` neighbouring word fingerprints."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total *= _U(0xD6E8FEB86659FD93)
        total += words[k: k + n]
    return scramble(total)


def run_starts(word_offsets: np.ndarray, length: int) -> np.ndarray:
    """Word positions from which ``length`` words follow in the same text."""
    n = int(word_offsets[-1])
    ok = np.ones(n, bool)
    for k in range(1, length):
        ends = word_offsets[1:] - k
        ok[ends[ends >= word_offsets[:-1]]] = False
    return np.flatnonzero(ok)


def keyed(texts: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Text number in the top 8 bits, 56 bits of the fingerprint below."""
    return (texts.astype(np.uint64) << _U(56)) | (prints >> _U(8))


def column_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; null texts are empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if offsets is None or not n:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset: column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def cuts(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of at most 256 texts that end once a megabyte is reached."""
    n, a = len(offsets) - 1, 0
    while a < n:
        b = int(np.searchsorted(offsets, offsets[a] + BLOCK_BYTES))
        b = min(n, a + BLOCK_TEXTS, max(a + 1, b))
        yield a, b
        a = b


def text_blocks(column: pa.Array, **options) -> Iterator[TextBlock]:
    """The texts of ``column`` in order, in cache-sized blocks."""
    data, offsets = column_arrays(column)
    for a, b in cuts(offsets):
        yield TextBlock(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], first=a, **options)
