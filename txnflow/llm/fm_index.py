"""An FM-index over short pieces of text: bit-packed wavelet levels and backward search, in numpy."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Finds all occurrences of many patterns of up to ``depth`` symbols at once.

    ``text`` holds numbers from 0 to ``size - 1`` and ends with a 0, which no pattern may hold. Suffixes are sorted by their first ``depth``
    symbols, which is all that patterns of that length need. The last column of the sorted rows is
    kept as one packed bit vector for each binary digit of its symbols, with a count for every 64 bits.
    """

    def __init__(self, text: np.ndarray, size: int, depth: int):
        n = len(text)
        rank, step = text.astype(np.int64), 1
        while True:
            order = np.argsort(rank, kind="stable")
            if step >= depth:
                break
            after = np.zeros(n, dtype=np.int64)
            after[: max(n - step, 0)] = rank[step:] + 1
            pair = rank * (max(n, size) + 2) + after
            order = np.argsort(pair, kind="stable")
            new = np.ones(n, dtype=bool)
            new[1:] = pair[order][1:] != pair[order][:-1]
            rank = np.empty(n, dtype=np.int64)
            rank[order] = np.cumsum(new) - 1
            step *= 2
        self.places, self.n = order, n
        column = text[order - 1].astype(np.int64)
        self.levels = []
        for bit in reversed(range(max(size - 1, 1).bit_length())):
            ones = (column >> bit & 1).astype(bool)
            packed = np.zeros(n // 64 + 1, dtype="<u8")
            packed.view(np.uint8)[: (n + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, n - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        symbols = np.arange(size)
        counts = np.bincount(text, minlength=size)
        self.base = np.cumsum(counts) - counts - self._descend(symbols, np.zeros(size, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns`` the range of ``places`` where it starts, from its last symbol backwards.

        Patterns found in fewer than ``least`` places get an empty range; they are given up on the way.
        """
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), self.n, dtype=np.int64)
        left = np.arange(len(patterns))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbols = patterns[left, column].astype(np.int64)
            base = self.base[symbols]
            start, end = base + self._descend(symbols, low[left]), base + self._descend(symbols, high[left])
            enough = end - start >= least
            low[left], high[left] = start, np.where(enough, end, start)
            left = left[enough]
        return low, high
