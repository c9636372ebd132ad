"""A suffix array over the words of one shard of a corpus."""

from collections.abc import Iterator

import numpy as np

from terrace.llm.words import run_start_mask

# Query sentinel for a word missing from the shard's vocabulary. Also terminates each query text.
NO_WORD = -1


class SuffixArray:
    """The sorted suffixes of a sequence of non-negative symbols. The last symbol must be unique."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (query start, length, positions in `symbols`) for each maximal exact match.

        The query suffixes at `starts` are searched as a batch, each for matches of at least its
        minimum length. Each additional symbol narrows a suffix's range of the array by binary
        search, and the entries that leave the range match for exactly the current length.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            targets = query[starts + length]
            next_low = self._first_at_least(targets, length, low, high)
            next_high = self._first_at_least(targets + 1, length, next_low, high)
            narrowed = (length >= min_lengths) & (next_high - next_low < high - low)
            for i in np.flatnonzero(narrowed):
                before = slice(low[i], next_low[i])
                after = slice(next_high[i], high[i])
                positions = np.concatenate([self.order[before], self.order[after]])
                positions = positions[
                    self.symbols[positions - 1] != query[starts[i] - 1]
                ]
                if len(positions):
                    yield int(starts[i]), length, np.sort(positions)
            active = next_low < next_high
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = next_low[active]
            high = next_high[active]
            length = length + 1

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first entry whose symbol at `depth` is >= its target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    order = np.arange(size)
    slots = np.arange(size)
    rank = np.empty(size, np.int64)
    keys, depth = symbols, 1
    while len(slots):
        key_order = np.argsort(keys)
        order[slots] = suffixes = order[slots][key_order]
        is_group_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth = 2 * depth
    return order
