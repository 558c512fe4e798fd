"""An FM-index over sequences of word numbers: counts and finds phrases by backward search."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class BitRank:
    """Bits with the number of ones before each position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        low = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletTree:
    """Ranks of symbols in a sequence, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        self.bits = range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1)
        for bit in self.bits:
            ones = (symbols >> bit) & 1 == 1
            self.levels.append((BitRank(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(n_symbols)
        self.first = self._down(every, np.zeros(n_symbols, np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, (ranks, zeros) in zip(self.bits, self.levels, strict=True):
            ones = ranks.ones(at)
            at = np.where((symbols >> bit) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._down(symbols, at) - self.first[symbols]

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it occurs before."""
        symbols = np.zeros(len(at), np.int64)
        for ranks, zeros in self.levels:
            bit, ones = ranks[at], ranks.ones(at)
            symbols = symbols * 2 + bit
            at = np.where(bit, zeros + ones, at - ones)
        return symbols, at - self.first[symbols]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that begin there; the zeros count as different, by position."""
    ends = symbols == 0
    rank = symbols.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(int(ends.sum()))
    step = 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == len(order) - 1:
            return order
        step *= 2


class FmIndex:
    """``symbols``: word numbers from 1, with a zero after each sequence."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_order(symbols)
        self.tree = WaveletTree(symbols[order - 1].astype(np.int64), n_symbols)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        # A sequence's first position is always sampled: no search walks over a zero.
        kept = (order % SAMPLE == 0) | (symbols[order - 1] == 0)
        self.sampled, self.positions = BitRank(kept), order[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows from ``low`` to below ``high`` of the index begin with the phrase.

        ``phrases`` has a row each, aligned to the right and filled with -1.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.below[-1], np.int64)
        live = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            live = live[column[live] >= 0]
            symbols = column[live].astype(np.int64)
            low[live] = self.below[symbols] + self.tree.rank(symbols, low[live])
            high[live] = self.below[symbols] + self.tree.rank(symbols, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions in the sequence at which the suffixes of these rows begin."""
        found = np.zeros(len(rows), np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            known = self.sampled[rows]
            found[left[known]] = self.positions[self.sampled.ones(rows[known])] + steps
            left, rows = left[~known], rows[~known]
            symbols, rank = self.tree.symbol_and_rank(rows)
            rows, steps = self.below[symbols] + rank, steps + 1
        return found
