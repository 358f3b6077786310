"""FM-index of a symbol sequence: backward search by wavelet-tree ranks, and
places of the hits from sampled suffix positions. Whole sets of phrases and
rows are worked on at once in numpy.

Symbols are positive; zeros separate stretches that no phrase may span.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8  # every eighth place of a stretch keeps its suffix position


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix, in order; an earlier separator sorts first.

    Ranks by the first 1, 2, 4, ... symbols until all differ. Separators differ
    from each other, so the longest stretch bounds the rounds.
    """
    n = len(symbols)
    gap = symbols == 0
    rank = np.where(gap, np.cumsum(gap) - 1, symbols.astype(np.int64) + np.count_nonzero(gap))
    step = 0
    while True:
        key = rank
        if step:
            key = rank * (n + 1)
            key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step = 2 * step or 1


class BitRanks:
    """How many ones stand before any place of a bit sequence."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def bit(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletTree:
    """Ranks of any symbol, from one bit sequence for each bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for shift in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = symbols >> shift & 1 == 1
            zeros = len(bits) - np.count_nonzero(bits)
            self.levels.append((shift, zeros, BitRanks(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(alphabet)
        self.origin = self._descend(every, np.zeros(alphabet, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, zeros, ranks in self.levels:
            ones = ranks.ones(at)
            at = np.where(symbol >> shift & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        return self._descend(symbol, at) - self.origin[symbol]

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and its rank there."""
        symbol = np.zeros(len(at), np.int64)
        for _, zeros, ranks in self.levels:
            one, ones = ranks.bit(at), ranks.ones(at)
            symbol = symbol << 1 | one
            at = np.where(one, zeros + ones, at - ones)
        return symbol, at - self.origin[symbol]


class FmIndex:
    """``symbols`` (below ``alphabet``) must end with a separator."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        order = suffix_array(symbols)
        last = symbols[order - 1]  # the symbol before each suffix; before the first, a separator
        self.tree = WaveletTree(last, alphabet)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        sampled = (order % SAMPLE == 0) | (last == 0)
        self.sampled, self.position = BitRanks(sampled), order[sampled]

    def search(self, text: np.ndarray, start: np.ndarray,
               length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with each phrase
        ``text[start:start + length]``: from the first result up to the second."""
        symbol = text[start + length - 1]
        low, high = self.first[symbol], self.first[symbol + 1]
        live = np.arange(len(start))
        for back in range(2, int(length.max(initial=0)) + 1):
            live = live[(length[live] >= back) & (low[live] < high[live])]
            if not len(live):
                break
            symbol = text[start[live] + length[live] - back]
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffix of each row starts: steps back to a sampled place."""
        found = np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        rows, steps = rows.copy(), 0
        while len(live):
            there = self.sampled.bit(rows)
            done = live[there]
            found[done] = self.position[self.sampled.ones(rows[there])] + steps
            live, rows = live[~there], rows[~there]
            symbol, rank = self.tree.access(rows)
            rows = self.first[symbol] + rank
            steps += 1
        return found
