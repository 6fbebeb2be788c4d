"""A suffix array over word ids with vectorised multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SEPARATOR = -1


class SuffixArray:
    """A suffix array over `tokens`, which must end with `SEPARATOR`. Matches never cross one."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.suffixes = _sort_suffixes(tokens)

    def narrow(
        self, queries: np.ndarray, starts: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search every suffix of `queries`, extending the match one word at a time.

        `queries` must end with `SEPARATOR`. For each match length from 1, yields the length, the
        query positions that still match, and their `[low, high)` ranges in `suffixes`. If `starts`
        is given, only the query suffixes at those positions are searched.
        """
        if starts is None:
            starts = np.flatnonzero(queries != SEPARATOR)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.suffixes))
        depth = 0
        while len(starts):
            targets = queries[starts + depth]
            low = self._first_at_least(targets, low, high, depth)
            high = self._first_at_least(targets + 1, low, high, depth)
            has_match = (low < high) & (targets != SEPARATOR)
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            depth = depth + 1
            yield depth, starts, low, high

    def _first_at_least(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.tokens[self.suffixes[mid] + depth] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers).

    Each separator gets a unique sort key, which breaks ties early.
    """
    n = len(tokens)
    keys = np.where(tokens == SEPARATOR, np.arange(n) - n, tokens)
    width = 1
    while True:
        order = np.argsort(keys)
        is_greater = np.diff(keys[order]) > 0
        if is_greater.all():
            return order
        ranks = np.zeros(n + width, np.int64)
        ranks[order[1:]] = np.cumsum(is_greater)
        keys = ranks[:n] * n + ranks[width:]
        width = 2 * width
