"""A word-level suffix array over one shard of training text."""

from collections.abc import Iterator

import numpy as np

# Sentinel in test text: separates items and replaces words missing from the shard's vocabulary.
NO_MATCH = -1


class SuffixArray:
    """Sorted suffixes of non-negative ``symbols``. Each text ends in a unique terminator."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def passages(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield passages shared with ``query`` as (sorted shard starts, query starts, lengths).

        Each shard start of a passage matches each of its query starts for at least the given
        length, and all maximal matches are included. The cross product is never materialised, so
        a passage's memory use is linear in its total occurrences on both sides.
        """
        matches = self._ranges(query, min_lengths)
        matches = matches[np.lexsort(matches.T[:2])]
        group_starts = np.flatnonzero(
            np.diff(matches[:, :2], axis=0, prepend=-1).any(axis=1)
        )
        for group in np.split(matches, group_starts)[1:]:
            low, high, query_starts, lengths = group.T
            yield np.sort(self.order[low[0] : high[0]]), query_starts, lengths

    def _ranges(self, query: np.ndarray, min_lengths: np.ndarray) -> np.ndarray:
        """Return matching suffix array ranges as rows of (low, high, query start, match length).

        ``query`` must end in ``NO_MATCH``. Each of its suffixes narrows its range by binary search,
        one symbol at a time. A range is recorded just before it shrinks, provided the match has
        reached that suffix's entry in ``min_lengths``.
        """
        starts = np.flatnonzero(query != NO_MATCH)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        matches, depth = [np.empty((0, 4), np.int64)], 0
        while len(starts):
            new_low, new_high = self._narrow(low, high, depth, query[starts + depth])
            size, new_size = high - low, new_high - new_low
            is_match_end = (new_size < size) & (depth >= min_lengths[starts])
            matches.append(
                np.column_stack([low, high, starts, np.full_like(low, depth)])[
                    is_match_end
                ]
            )
            # Prune a suffix if all its matches are contained in those of the preceding suffix.
            active = new_size > 0
            active[1:] &= (np.diff(starts) > 1) | (size[1:] > new_size[:-1])
            starts = starts[active]
            low = new_low[active]
            high = new_high[active]
            depth += 1
        return np.concatenate(matches)

    def _narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range to the suffixes that have its target symbol at offset ``depth``."""
        _, unique_idx, inverse = np.unique(
            (low << 32) + targets, return_index=True, return_inverse=True
        )
        high = high[unique_idx]
        targets = targets[unique_idx]
        new_low = self._bisect(low[unique_idx], high, depth, targets)
        return (
            new_low[inverse],
            self._bisect(new_low, high, depth, targets + 1)[inverse],
        )

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each round sorts only the suffixes that are still tied."""
    n = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 15)
    depth = 63 // bits
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(n, np.int64)
    for step in range(depth):
        keys = keys << bits | padded[step : step + n]
    order = np.arange(n)
    rank = np.empty(n, np.int64)
    unresolved = np.arange(n)
    while len(unresolved):
        sort_idx = keys.argsort()
        suffixes = order[unresolved] = order[unresolved][sort_idx]
        is_group_start = np.concatenate([[True], np.diff(keys[sort_idx]) != 0, [True]])
        rank[suffixes] = np.maximum.accumulate(unresolved * is_group_start[:-1])
        tied = ~(is_group_start[:-1] & is_group_start[1:])
        unresolved = unresolved[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] * n + rank[suffixes + depth]
        depth *= 2
    return order
