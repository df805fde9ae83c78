"""An FM-index over word numbers: phrase search by ranks in a wavelet tree."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8  # suffix positions that are kept


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling. Separators (0) are smaller than words and differ from each other."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum()).astype(np.int64)
    size, step = len(symbols), 1
    while True:
        ahead = np.zeros(size, np.int64)
        ahead[: size - step] = rank[step:] + 1
        key = rank * (max(size, int(rank.max())) + 2) + ahead
        order = np.argsort(key)
        ordered = key[order]
        places = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = places
        if places[-1] == size - 1:
            return order
        step *= 2


class FmIndex:
    """Counts and finds phrases in a sequence of word numbers from 1; 0 separates texts.

    The last symbol must be 0. Phrases never cross a separator. ``largest`` is
    the highest number in any phrase; the sequence itself may end below it.
    """

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        before = symbols[order - 1]  # the symbol in front of each suffix
        self.depth = max(1, largest.bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=(1 << self.depth) + 1))])
        self.ones, self.zeros, level = [], [], before
        for bit in reversed(range(self.depth)):
            high = (level >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(high, dtype=np.int32)]))
            self.zeros.append(len(level) - int(high.sum()))
            level = np.concatenate([level[~high], level[high]])
        self.before = before
        # Every text start is sampled, so walking back never crosses a separator.
        self.sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.position = np.where(self.sampled, order, -1)

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often a symbol occurs among the first ``place`` preceding symbols."""
        start = np.zeros_like(place)
        for ones, zeros, bit in zip(self.ones, self.zeros, reversed(range(self.depth)), strict=True):
            high = (symbol >> bit & 1).astype(bool)
            start = np.where(high, zeros + ones[start], start - ones[start])
            place = np.where(high, zeros + ones[place], place - ones[place])
        return place - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of phrases, one per line of a matrix padded on the right; backward, all at once."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((column < lengths) & (low < high))
            symbol = phrases[live, column]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes in the sequence: walk back to a sampled one and count the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbol = self.before[rows[walking]]
            rows[walking] = self.first[symbol] + self.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.position[rows] + steps
