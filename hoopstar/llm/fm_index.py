"""FM-index over the passages of one shard, with matching statistics computed by backward search.

The search follows Ohlebusch, Gog and Kügel (2010): extend a match to the left while it still
occurs, and otherwise fall back to the enclosing LCP interval. The search is vectorised across all
passages of a shard, so each operation takes an array of intervals.
"""

import numpy as np

from hoopstar.llm import arrays

_SEPARATOR = 0
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A wavelet tree in the pointerless matrix layout, with one packed bit vector per level.

    Uses 1.5 bits per symbol per level, including the rank directory.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in range(int(symbols.max()).bit_length()):
            bits = (symbols >> shift & 1).astype(bool)
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = arrays.lengths_to_offsets(np.bitwise_count(words)).astype(
                np.int32
            )
            self.levels.append((words, ones_before, len(bits) - ones_before[-1]))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_position(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Count symbols smaller than ``symbol``, plus equal ones before ``position`` (LF mapping).

        Levels partition on the least significant bit first, so the leaves are in sorted order.
        """
        for shift, (words, ones_before, zeros) in enumerate(self.levels):
            word_idx = position >> 6
            low_bits = words.take(word_idx) & _LOW_BIT_MASKS.take(position & 63)
            ones = ones_before.take(word_idx) + np.bitwise_count(low_bits)
            position = np.where(symbol >> shift & 1, zeros + ones, position - ones)
        return position


class RangeMinimum:
    """A sparse table for range minimum queries, precomputed over power-of-two range lengths."""

    def __init__(self, values: np.ndarray):
        self.table = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self.table)):
            half = 1 << level - 1
            prev_minima = self.table[level - 1]
            np.minimum(
                prev_minima[:-half], prev_minima[half:], out=self.table[level, :-half]
            )
            self.table[level, -half:] = prev_minima[-half:]

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``low:high``. Ranges must be non-empty."""
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self.table[level, low], self.table[level, high - (1 << level)]
        )

    def nearest_below(
        self, pos: np.ndarray, cutoff: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Locate the nearest value below ``cutoff`` on each side of ``pos``. Both must exist."""
        left, right = pos, pos
        for level, minima in reversed(list(enumerate(self.table))):
            step = 1 << level
            left = left - step * (minima.take(np.maximum(left - step, 0)) >= cutoff)
            right = right + step * (minima.take(right) >= cutoff)
        return left - 1, right


class FMIndex:
    """A Burrows-Wheeler index over passages of positive integer symbols, each with an owner id."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols.astype(np.int32), np.cumsum(lengths), _SEPARATOR)
        suffix_array, lcp = _build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.common = np.pad(lcp, 1).astype(np.min_scalar_type(lengths.max()))
        self.common_minima = RangeMinimum(self.common)
        self.owners, ranks = np.unique(owners, return_inverse=True)
        ranks = ranks.astype(np.min_scalar_type(len(self.owners)))
        self.first_owner = RangeMinimum(np.repeat(ranks, lengths + 1)[suffix_array])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        query_owners: np.ndarray,
        threshold: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query passage.

        Only indexed passages with a smaller owner id than the query's are matched. A search stops
        early once it can no longer reach ``threshold``, leaving earlier positions at 0.
        """
        statistics = np.zeros(len(symbols), np.int64)
        offsets = arrays.lengths_to_offsets(lengths)
        query_ranks = np.searchsorted(self.owners, query_owners)
        remaining = lengths.copy()
        match_len = np.zeros(len(lengths), np.int64)
        intervals = np.tile([[0], [self.size]], len(lengths))
        while len(
            active := np.flatnonzero(
                (remaining > 0) & (remaining + match_len >= threshold)
            )
        ):
            position = offsets[active] + remaining[active] - 1
            extended = self.transform.sorted_position(
                symbols[position], intervals[:, active]
            )
            is_match = extended[0] < extended[1]
            is_match[is_match] = (
                self.first_owner.least(*extended[:, is_match])
                < query_ranks[active[is_match]]
            )
            failed = active[~is_match & (match_len[active] > 0)]
            remaining[active] -= is_match | (match_len[active] == 0)
            intervals[:, active[is_match]] = extended[:, is_match]
            match_len[active] += is_match
            statistics[position[is_match]] = match_len[active[is_match]]
            intervals[:, failed], match_len[failed] = self._enclosing(
                *intervals[:, failed]
            )
        return statistics

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's enclosing LCP interval and its common prefix length."""
        bound = np.where(self.common[low] >= self.common[high], low, high)
        lcp = self.common[bound]
        intervals = np.tile([[0], [self.size]], len(bound))
        intervals[:, lcp > 0] = self.common_minima.nearest_below(
            bound[lcp > 0], lcp[lcp > 0]
        )
        return intervals, lcp


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each separator gets a unique rank, so comparisons never cross a passage boundary.
    """
    is_separator = text == _SEPARATOR
    separator_ranks = np.cumsum(is_separator)
    ranks = [
        np.where(is_separator, separator_ranks, separator_ranks[-1] + text).astype(
            np.int32
        )
    ]
    while True:
        rank, prefix_len = ranks[-1], 1 << len(ranks) - 1
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -prefix_len)
        suffix_array = np.argsort(keys)
        is_new_key = arrays.changes(keys[suffix_array])
        if is_new_key.all():
            break
        ranks.append(np.empty_like(rank))
        ranks[-1][suffix_array] = np.cumsum(is_new_key)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp
