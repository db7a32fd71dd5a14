"""A full-text index of a sequence of small integers: backward search over wavelet-tree
ranks, and positions from a sampled suffix array. Everything is vectorised over patterns."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Zero is the separator: suffixes are told apart at
    their first separator by its position, so long repeats end with their run."""
    n = len(symbols)
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols + int(breaks.sum())).astype(np.int64)
    step = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:n - step] = rank[step:] + 1
        pair = rank * (int(rank.max()) + 2) + following
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        fresh = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if fresh[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        step *= 2


class WaveletTree:
    """Counts of a symbol before a position, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position."""
        start, end = np.zeros_like(position), position
        for bit, ones, zeros in self.levels:
            is_one = (symbol >> bit & 1).astype(bool)
            start, end = (np.where(is_one, zeros + ones[x], x - ones[x]) for x in (start, end))
        return end - start


class FMIndex:
    """``symbols`` holds non-negative integers; zero separates runs and is never searched."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        symbols = np.append(symbols, 0)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the symbol before each suffix, in suffix order
        largest = int(symbols.max()) + 1
        self.tree = WaveletTree(self.last, max(1, largest.bit_length()))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=largest + 1))))
        # A step back over a separator isn't defined, so run starts are always sampled.
        kept = (order % sample == 0) | (self.last == 0)
        self.kept, self.position = kept, np.where(kept, order, -1)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix interval of each pattern (a row, filled to the right with anything)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        alive = np.arange(len(patterns))
        for back in range(1, int(lengths.max(initial=0)) + 1):
            alive = alive[high[alive] > low[alive]]
            now = alive[lengths[alive] >= back]
            if not len(now):
                break
            symbol = patterns[now, lengths[now] - back]
            known = symbol < len(self.first) - 1
            symbol = np.where(known, symbol, 0)
            low[now] = self.first[symbol] + self.tree.rank(symbol, low[now])
            high[now] = np.where(known, self.first[symbol] + self.tree.rank(symbol, high[now]), low[now])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows begin: step back until a sampled one is met."""
        found = np.full(len(rows), -1, np.int64)
        todo, at, steps = np.arange(len(rows)), rows, 0
        while len(todo):
            done = self.kept[at]
            found[todo[done]] = self.position[at[done]] + steps
            todo, at, steps = todo[~done], at[~done], steps + 1
            symbol = self.last[at]
            at = self.first[symbol] + self.tree.rank(symbol, at)
        return found
