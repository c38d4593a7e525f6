"""A compressed index of a sequence of symbols (an FM-index) that counts and locates
many phrases at once: suffixes sorted by doubling, their preceding symbols in a wavelet
matrix, backward search through its ranks, and positions kept for every few symbols."""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; the last symbol is the unique smallest."""
    rank, step = symbols.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1 if step < len(rank) else 0
        key = rank * (rank.max() + 2) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        step *= 2
        if rank[order[-1]] == len(rank) - 1 or step >= 2 * len(rank):
            return order


class Bits:
    """A bitmap with the number of ones before every 64 bits."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate((bits, np.zeros(64 + -len(bits) % 64, bits.dtype))), bitorder="little")
        self.words = packed.view("<u8")
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Ones before position i."""
        word, bit = i >> 6, (i & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class PhraseIndex:
    """Index over symbols from 1; 0 is kept for the end."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)
        suffixes = sorted_suffixes(symbols)
        before = symbols[suffixes - 1]
        self.size, largest = len(symbols), int(symbols.max())
        self.levels, left = [], before
        for bit in reversed(range(max(largest.bit_length(), 1))):
            ones = (left >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), int(len(ones) - ones.sum())))
            left = np.concatenate((left[~ones], left[ones]))
        counts = np.bincount(symbols, minlength=largest + 1)
        smaller = np.cumsum(counts) - counts
        first = np.zeros(largest + 1, np.int64)
        present, place = np.unique(left, return_index=True)
        first[present] = place
        # From a symbol's place in the last level to its row among the sorted suffixes.
        self.shift, self.known = smaller - first, counts > 0
        kept = suffixes % SAMPLE == 0
        self.kept, self.positions = Bits(kept), suffixes[kept]

    def _step(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self.levels:
            ones = bits.rank(rows)
            rows = np.where(symbols >> bit & 1, zeros + ones, rows - ones)
        return rows + self.shift[symbols]

    def _back(self, rows: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that begin one symbol earlier."""
        symbols = np.zeros(len(rows), np.int64)
        for bit, bits, zeros in self.levels:
            ones, set_bits = bits.rank(rows), bits[rows]
            symbols |= set_bits.astype(np.int64) << bit
            rows = np.where(set_bits, zeros + ones, rows - ones)
        return rows + self.shift[symbols]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of phrases of one length (a row each): phrase numbers and positions."""
        live = np.flatnonzero(((phrases < len(self.known)) & (phrases > 0)).all(1))
        live = live[self.known[phrases[live]].all(1)]
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.size)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[live, column]
            low, high = self._step(low, symbols), self._step(high, symbols)
            found = high > low
            live, low, high = live[found], low[found], high[found]
        many = high - low
        rows = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        which, at, steps = np.repeat(live, many), np.empty(len(rows), np.int64), 0
        open_rows = np.arange(len(rows))
        while len(open_rows):
            sampled = self.kept[rows]
            at[open_rows[sampled]] = self.positions[self.kept.rank(rows[sampled])] + steps
            open_rows, rows, steps = open_rows[~sampled], self._back(rows[~sampled]), steps + 1
        return which, at
