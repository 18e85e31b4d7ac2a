"""Words of whole text columns, found and hashed with numpy in bounded slices.

Arrow batches are cut into slices of about ``SLICE_BYTES``; a longer text is a
slice of its own. NULL counts as an empty text. A word's hash depends only on
its bytes, so equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

_BYTES = np.arange(256)
NOT_SPACE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
LETTERS_AND_DIGITS = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


EXACT = mix(np.arange(1, 257, dtype=np.uint64))
LOWER = EXACT.copy()
LOWER[65:91] = EXACT[97:123]


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(position of the first text, texts) for consecutive slices of bounded size."""
    texts = texts.fill_null("")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, int(ends[at]) + SLICE_BYTES, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


class Words:
    """Words of a slice: byte range, hash and the text each belongs to."""

    def __init__(self, texts: pa.Array, inside: np.ndarray = NOT_SPACE, codes: np.ndarray = EXACT):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        low, high = int(offsets[0]), int(offsets[-1])
        self.data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
        self.offsets = offsets.astype(np.int64) - low
        n = len(self.data)
        self.is_word = inside[self.data]
        begins, stops = self.is_word.copy(), self.is_word.copy()
        begins[1:] &= ~self.is_word[:-1]
        stops[:-1] &= ~self.is_word[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        begins[edges] = self.is_word[edges]
        stops[edges - 1] = self.is_word[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(stops) + 1
        _Powers.reach(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[self.data] * _Powers.up[:n], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * _Powers.down[self.start])
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.count)
        self.left = self.first[1:][self.text] - np.arange(len(self.start))

    def grams(self, k: int) -> np.ndarray:
        """Hash of the k words from each word on; right only where ``left >= k``."""
        n = len(self.hash)
        total = np.zeros(n, np.uint64)
        for j in range(min(k, n)):
            total[: n - j] = total[: n - j] * _STEP + self.hash[j:]
        return mix(total)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of ``width`` values from each position on; shorter at the end."""
    least, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        if step < len(least):
            least[:-step] = np.minimum(least[:-step], least[step:])
        have += step
    return least
