"""Texts as flat arrays, so that work on many small pieces of text is a few array operations.

Helpers for code that runs inside tasks. Hashes are 64-bit: two different pieces share one with a
chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Arrays for one chunk of text take about 60 bytes a character.
CHUNK_CHARS = 1_500_000
_BASE = 0x9E3779B97F4A7C13


def chunks(texts: list[str | None], size: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of neighbouring texts with about ``size`` characters; a longer text stands alone."""
    start = chars = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and chars + n > size:
            yield start, i
            start, chars = i, 0
        chars += n
    if start < len(texts):
        yield start, len(texts)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; different values stay different."""
    out = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        out ^= out >> np.uint64(shift)
        out *= np.uint64(factor)
    out ^= out >> np.uint64(31)
    return out


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The polynomial hashes of all prefixes, and per position the factor that moves a span to the start."""
    powers, inverse = _powers(max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums, inverse


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every span, from one array of prefix sums."""
    sums, inverse = prefix_sums(values)
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


class Words:
    """All words of some texts: maximal runs other than space, tab, \\n, \\v, \\f and \\r.

    ``data`` holds the texts' UTF-8 bytes; word i is ``data[start[i]:end[i]]``, has the hash
    ``hash[i]`` and belongs to text ``text[i]``. Text t has the words ``first[t]`` to
    ``first[t + 1]`` and, with a line feed after it, the bytes ``begins[t]`` to ``begins[t + 1]``.
    A null text has none. ``inside`` may name other bytes that words consist of.
    """

    def __init__(self, texts: list[str | None], lower: bool = False, inside: np.ndarray | None = None):
        encoded = [(t or "").encode("utf-8") for t in texts]
        if lower:
            encoded = [t.lower() for t in encoded]
        self.raw = b"\n".join([*encoded, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        space = (self.data == 32) | ((self.data >= 9) & (self.data <= 13)) if inside is None else ~inside[self.data]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(space) and not space[0]:
            edge = np.concatenate([[0], edge])
        self.start, self.end = edge[::2], edge[1::2]
        self.begins = np.cumsum([0, *(len(t) + 1 for t in encoded)])
        self.first = np.searchsorted(self.start, self.begins)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.hash = span_hashes(_byte_values()[self.data], self.start, self.end)

    def window_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every window of n words inside one text, and the window's hash."""
        at = np.arange(max(0, len(self.hash) - n + 1))
        at = at[self.text[at] == self.text[at + n - 1]] if len(at) else at
        return at, span_hashes(self.hash, at, at + n)


class HashTable:
    """A fixed map from distinct 64-bit keys to their positions, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray):
        self.size = 1 << max(4, int(len(keys) * 3).bit_length())
        self.keys = np.append(keys.astype(np.uint64), np.uint64(0))
        self.slots = np.full(self.size, -1, np.int32)
        self.rounds = 0
        left = np.arange(len(keys))
        slot = self._slot(self.keys[:-1])
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            left_over = self.slots[slot] != left
            left, slot = left[left_over], (slot[left_over] + 1) % self.size
            self.rounds += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) & np.uint64(self.size - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        keys = keys.astype(np.uint64)
        slot = self._slot(keys)
        out = self.slots[slot]
        open_ = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        for _ in range(self.rounds):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) % self.size
            out[open_] = self.slots[slot[open_]]
            now = out[open_]
            open_ = open_[(now >= 0) & (self.keys[now] != keys[open_])]
        out[open_] = -1
        return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. Sorting numbers is faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions ``start[0], start[0] + 1, ...`` of all spans, one span after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)
