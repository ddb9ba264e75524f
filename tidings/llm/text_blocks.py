"""Vectorized access to many texts at once, for use inside Arrow UDFs.

Texts of an Arrow array are joined into blocks of a few megabytes; words and
hashes of byte ranges are then computed for the whole block with numpy instead
of per text. A block always holds whole texts, so a very long text simply makes
a longer block. A null text counts as an empty one.

A word is a run of ASCII letters, digits and non-ASCII characters; hashes treat
A-Z as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[np.r_[48:58, 65:91, 97:123, 128:256]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_FACTOR, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 4096), base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class TextBlock:
    """Some whole texts as one byte array, with a zero byte after each text."""

    def __init__(self, texts: list[bytes], first: int = 0, letters: np.ndarray = LOWER):
        self.first = first  # position of the block's first text in its array
        self.size = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.end = np.cumsum(self.size + 1) - 1
        self.start = self.end - self.size
        self.data = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8)
        self._letters = letters
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.size)

    def with_letters(self, letters: np.ndarray) -> TextBlock:
        """The same texts, hashed with other letters in place of some bytes."""
        other = copy(self)
        other._letters, other._sums = letters, None
        return other

    def hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each byte range ``[begin, end)``; equal bytes give equal hashes."""
        if self._sums is None:
            powers, _ = _powers_up_to(len(self.data) + 1)
            values = (self._letters[self.data].astype(np.uint64) + np.uint64(1)) * powers[:-1]
            self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
            np.cumsum(values, out=self._sums[1:])
        _, inverse = _powers_up_to(len(self.data) + 1)
        return mix64((self._sums[end] - self._sums[begin]) * inverse[begin])

    def words(self, is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end of every word, and where each text's words begin in
        these arrays (one entry more than there are texts)."""
        inside = np.empty(len(self.data) + 1, dtype=np.int8)
        inside[0] = 0
        inside[1:] = is_word[self.data]  # the last byte is a zero byte, never a word
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edges[0::2], edges[1::2]
        return begin, end, np.append(np.searchsorted(begin, self.start), len(begin))


def text_blocks(texts: pa.Array, letters: np.ndarray = LOWER) -> Iterator[TextBlock]:
    """Cut an Arrow array of texts into blocks."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    rows = texts.cast(pa.binary()).to_pylist()
    first, held = 0, 0
    for k, row in enumerate(rows):
        if row is None:
            rows[k] = row = b""
        held += len(row) + 1
        if held >= BLOCK_BYTES:
            yield TextBlock(rows[first : k + 1], first, letters)
            first, held = k + 1, 0
    if first < len(rows):
        yield TextBlock(rows[first:], first, letters)


def per_text_sum(values: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Sum per text of a value per word."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[first_word[1:]] - sums[first_word[:-1]]
