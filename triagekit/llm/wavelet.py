"""A compressed full-text index over whole-number symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """A sequence stored as one bit vector a level, counting how often a symbol occurs before a position."""

    def __init__(self, values: np.ndarray, size: int):
        """``values`` are below ``size``."""
        self.levels = max(1, int(size - 1).bit_length())
        self.bits, self.ones, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (values >> level & 1).astype(bool)
            words = np.zeros(len(bit) // 64 + 1, np.uint64)
            packed = np.packbits(bit, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            self.bits.append(words)
            self.ones.append(np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            values = np.concatenate([values[~bit], values[bit]])
        self.leaf = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, (words, ones, zeros) in enumerate(zip(self.bits, self.ones, self.zeros, strict=True)):
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            rank = ones[word] + np.bitwise_count(words[word] & below)
            at = np.where(symbol >> (self.levels - 1 - level) & 1, zeros + rank, at - rank)
        return at

    def count_before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._descend(symbol, at) - self.leaf[symbol]


class FmIndex:
    """Finds how often short patterns occur in strings of symbols, by backward search.

    ``symbols`` holds all strings, one after the other, with values from 1; ``string`` names the
    string of each place. Patterns may have up to ``depth`` symbols, 5 at most: the suffixes are
    sorted by no more than that.
    """

    def __init__(self, symbols: np.ndarray, string: np.ndarray, depth: int = 5):
        n, size = len(symbols), int(symbols.max(initial=0)) + 1
        more = np.append(string[1:] == string[:-1], False)

        def then(rank: np.ndarray, other: np.ndarray, steps: int) -> np.ndarray:
            """One number for the order of ``rank`` and, among equals, of ``other`` some steps on."""
            after = np.zeros(n, np.int64)
            if steps < n:
                same = string[steps:] == string[:-steps]
                after[:-steps][same] = other[steps:][same]
            return np.unique(rank * (int(other.max(initial=0)) + 1) + after, return_inverse=True)[1] + 1

        rank, reach = symbols, 1
        while reach < depth:
            rank, reach = (then(rank, rank, reach), reach * 2) if reach * 2 <= depth else (then(rank, symbols, reach), reach + 1)
        order = np.argsort(rank, kind="stable")
        before = np.where(order > 0, symbols[order - 1], 0)
        before[(order == 0) | ~more[order - 1]] = 0  # a string's first symbol has none before it
        self.tree = WaveletTree(before, size)
        self.first = np.append(0, np.cumsum(np.bincount(symbols, minlength=size)))
        self.ends = np.bincount(symbols[~more], minlength=size)

    def occurrences(self, patterns: np.ndarray) -> np.ndarray:
        """How often each row of ``patterns`` occurs. All its symbols occur in the index."""
        last = patterns[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[:, column]
            begin = self.first[symbol] + self.ends[symbol]
            low, high = begin + self.tree.count_before(symbol, low), begin + self.tree.count_before(symbol, high)
        return high - low
