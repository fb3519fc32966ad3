"""Set-similarity self-join within one block, using dual traversal of a signature tree."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from hoopstar.llm import arrays

_BITS_PER_TOKEN = 16
_BITMAP_WORDS_PER_STEP = 1 << 16
_SIZE_SENTINEL = 1 << 40


class SignatureTree:
    """A complete binary tree over sets. Node 1 is the root, and node n has children 2n and 2n + 1.

    Each node stores the OR of its sets' token bitmaps and the range of their sizes. These bound
    the overlap between any set in its subtree and any set in another node's subtree.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, sizes: np.ndarray):
        """Build the tree from a flat array of the tokens that sets may share.

        Set ``i`` has ``sizes[i]`` tokens in total, of which ``lengths[i]`` are in ``tokens``.
        Sets of similar size should be adjacent.
        """
        codes, _ = pd.factorize(tokens)
        is_shared = np.bincount(codes) > 1
        set_indices = arrays.row_indices(lengths)[is_shared[codes]]
        self.codes = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
        shared_counts = np.bincount(set_indices, minlength=len(sizes))
        self.offsets = arrays.lengths_to_offsets(shared_counts)
        self.sizes = sizes
        self.first_leaf = 1 << (len(sizes) - 1).bit_length()

        n_bits = 64 * (
            min(is_shared.sum(), _BITS_PER_TOKEN * len(set_indices) // len(sizes)) // 64
            + 1
        )
        bit_matrix = np.zeros((len(sizes), n_bits), bool)
        bit_matrix[set_indices, self.codes % n_bits] = True
        bitmaps = np.packbits(bit_matrix, axis=1).view(np.uint64)
        self.bitmaps = self._combine(bitmaps, np.bitwise_or, 0)
        self.smallest = self._combine(sizes, np.minimum, _SIZE_SENTINEL)
        self.largest = self._combine(shared_counts, np.maximum, 0)
        # Count the tokens that a bitmap misses because they collide with another in the same set.
        self.unseen = self._combine(shared_counts - _popcount(bitmaps), np.maximum, 0)

    def _combine(
        self, leaves: np.ndarray, merge_fn: Callable, fill_value: int
    ) -> np.ndarray:
        """Aggregate the leaf values bottom-up and return a value for every node."""
        nodes = np.full(
            (2 * self.first_leaf, *leaves.shape[1:]), fill_value, leaves.dtype
        )
        nodes[self.first_leaf : self.first_leaf + len(leaves)] = leaves
        level_start = self.first_leaf
        while level_start > 1:
            children = nodes[level_start : 2 * level_start]
            nodes[level_start // 2 : level_start] = merge_fn(
                children[0::2], children[1::2]
            )
            level_start //= 2
        return nodes

    def links(
        self, percent: int, components: np.ndarray, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield pairs of sets in different ``components`` with at least ``percent`` similarity.

        Each pair includes its exact Jaccard similarity. If ``spanning`` is true, each match merges
        its two components, so only a spanning forest of the full join's edges is yielded.
        """
        components, _ = pd.factorize(components)
        min_component, max_component = self._class_ranges(components)
        chunk_size = max(1, _BITMAP_WORDS_PER_STEP // self.bitmaps.shape[1])
        stack = [np.ones((2, 1), np.int64)]
        while stack:
            pairs = stack.pop()
            pairs = pairs[
                :, min_component[pairs].min(axis=0) < max_component[pairs].max(axis=0)
            ]
            pairs = pairs[:, self._may_link(pairs, percent)]
            if pairs.size and pairs[0, 0] < self.first_leaf:
                children = (
                    2 * pairs[:, :, None] + [[[0, 0, 1, 1]], [[0, 1, 0, 1]]]
                ).reshape(2, -1)
                children = children[:, children[0] <= children[1]]
                stack += np.split(
                    children, range(chunk_size, children.shape[1], chunk_size), axis=1
                )
            elif pairs.size:
                for left, right in (pairs - self.first_leaf).T.tolist():
                    if components[left] == components[right]:
                        continue
                    overlap = self._overlap(left, right)
                    union = self.sizes[left] + self.sizes[right] - overlap
                    if 100 * overlap >= percent * union:
                        yield left, right, overlap / union
                        if spanning:
                            components[components == components[right]] = components[
                                left
                            ]
                min_component, max_component = self._class_ranges(components)

    def _class_ranges(self, components: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._combine(components, np.minimum, _SIZE_SENTINEL), self._combine(
            components, np.maximum, -1
        )

    def _may_link(self, pairs: np.ndarray, percent: int) -> np.ndarray:
        """Check if each node pair's overlap upper bound is enough for its smallest sets to match."""
        bitmap_overlap = _popcount(self.bitmaps[pairs[0]] & self.bitmaps[pairs[1]])
        max_overlap = np.minimum(
            bitmap_overlap + self.unseen[pairs], self.largest[pairs]
        ).min(axis=0)
        return (100 + percent) * max_overlap >= percent * self.smallest[pairs].sum(
            axis=0
        )

    def _overlap(self, left: int, right: int) -> int:
        sets = [
            self.codes[self.offsets[i] : self.offsets[i + 1]] for i in (left, right)
        ]
        return len(np.intersect1d(*sets, assume_unique=True))


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
