"""Pairs of words that differ by one letter, from a bit-sliced index of positions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

CELLS = 1 << 20  # 64-word cells that one step of the search works on


def as_codes(words: list[str]) -> np.ndarray:
    """Words of one length as a table of code points."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


class PositionIndex:
    """Words of one length; for each position and letter, a bitset of the words that have it there."""

    def __init__(self, words: list[str]):
        codes = as_codes(words)
        self.words, self.length = words, codes.shape[1]
        self.letters = np.unique(codes)
        cells = -(-len(words) // 64)
        # The last bitset of each position stays empty: it stands for letters that no word has.
        self.planes = np.zeros((self.length, len(self.letters) + 1, cells), np.uint64)
        for place in range(self.length):
            self.planes[place, :-1] = self.bitset(codes[:, place] == self.letters[:, None], cells)
        self.all = self.bitset(np.ones((1, len(words)), bool), cells)

    @staticmethod
    def bitset(flags: np.ndarray, cells: int) -> np.ndarray:
        padded = np.zeros((len(flags), cells * 64), bool)
        padded[:, : flags.shape[1]] = flags
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def numbered(self, codes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.letters, codes)
        known = self.letters[np.minimum(place, len(self.letters) - 1)] == codes
        return np.where(known, place, len(self.letters))

    def one_replaced(self, queries: np.ndarray) -> np.ndarray:
        """Words that differ from each query by exactly one replaced letter."""
        exact = np.repeat(self.all, len(queries), axis=0)
        one_error = np.zeros_like(exact)
        for place in range(self.length):
            here = self.planes[place, queries[:, place]]
            one_error = (one_error & here) | (exact & ~here)
            exact &= here
        return one_error

    def one_added(self, queries: np.ndarray) -> np.ndarray:
        """Words that have exactly one letter more than each query, which is a letter shorter."""
        exact = np.repeat(self.all, len(queries), axis=0)
        one_error = np.zeros_like(exact)
        for place in range(self.length - 1):
            letter = queries[:, place]
            one_error = (one_error | exact) & self.planes[place + 1, letter]
            exact &= self.planes[place, letter]
        return one_error | exact

    def search(self, queries: list[str]) -> Iterator[tuple[str, str]]:
        """Pairs of a query and a near word of the index; queries are as long as its words or a letter shorter."""
        codes = self.numbered(as_codes(queries))
        follow = self.one_replaced if codes.shape[1] == self.length else self.one_added
        step = max(1, CELLS // self.all.shape[1])
        for start in range(0, len(queries), step):
            found = follow(codes[start : start + step])
            query, cell = np.nonzero(found)
            bits = np.unpackbits(found[query, cell].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            hit, bit = np.nonzero(bits)
            for q, w in zip((query[hit] + start).tolist(), (cell[hit] * 64 + bit).tolist(), strict=True):
                yield queries[q], self.words[w]


def by_length(words: list[str]) -> dict[int, list[str]]:
    groups = defaultdict(list)
    for word in words:
        groups[len(word)].append(word)
    return groups


def near_pairs(indexed: list[str], queries: list[str]) -> set[tuple[str, str]]:
    """All pairs of a query and an indexed word that is one replaced letter away or a letter longer by one."""
    pairs, asked = set(), by_length(queries)
    for length, words in by_length(indexed).items():
        index = PositionIndex(words) if length in asked or length - 1 in asked else None
        for size in (length - 1, length):
            if size and size in asked:
                pairs.update(index.search(asked[size]))
    return pairs
