"""Suffix arrays with common prefixes, built with whole-array steps."""

from __future__ import annotations

import numpy as np


class Suffixes:
    """All suffixes of a row of symbols in order, and what neighbours have in common.

    The last symbol must occur once. ``order`` lists the starts of the sorted
    suffixes, ``place`` is its inverse, and ``common[k]`` is the number of
    symbols that suffixes ``order[k - 1]`` and ``order[k]`` start with together.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        _, group, size = np.unique(symbols, return_inverse=True, return_counts=True)
        # A suffix's rank is the number of suffixes before its group. Level k groups suffixes by their first 2**k symbols.
        rank = (np.cumsum(size) - size)[group]
        open_ = np.flatnonzero(size[group] > 1)
        self.levels = [rank]
        while len(open_):
            ahead = rank[np.minimum(open_ + (1 << len(self.levels) - 1), n - 1)]
            sorted_ = np.argsort(rank[open_] * n + ahead)
            open_, ahead = open_[sorted_], ahead[sorted_]
            old = rank[open_]
            new_old = np.concatenate(([True], old[1:] != old[:-1]))
            new = new_old | np.concatenate(([True], ahead[1:] != ahead[:-1]))
            at = np.arange(len(open_))
            first = at[new][np.cumsum(new) - 1]
            rank = rank.copy()
            rank[open_] = old + first - at[new_old][np.cumsum(new_old) - 1]
            self.levels.append(rank)
            alone = new & np.append(new[1:], True)
            open_ = np.sort(open_[~alone])
        self.place = rank
        self.order = np.empty(n, np.int64)
        self.order[rank] = np.arange(n)
        self.common = np.zeros(n, np.int64)
        self.common[1:] = self.ahead(self.order[:-1], self.order[1:])

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b``, each two different ones, have in common."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            length += (level[a + length] == level[b + length]) * (1 << k)
        return length

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols just before ``a`` and ``b`` (``a < b``) are the same."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            level, at = self.levels[k], a - length - (1 << k)
            same = at >= 0
            same[same] = level[at[same]] == level[at[same] + (b - a)[same]]
            length += same * (1 << k)
        return length


def intervals(common: list[int]) -> tuple[list[int], list[int]]:
    """For each place in ``common``, where the suffixes that start with that many common symbols begin and end.

    The place splits this interval in two: from the last place before it with
    no larger value, and up to the next one with a smaller value.
    """
    n = len(common)
    begin, end, stack = [0] * n, [n] * n, []
    for at, length in enumerate(common):
        while stack and common[stack[-1]] > length:
            end[stack.pop()] = at
        begin[at] = stack[-1] if stack else 0
        stack.append(at)
    return begin, end
