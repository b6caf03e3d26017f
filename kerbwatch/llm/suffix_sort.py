"""Merge sort suffixes using prefix hashes, then verify the order with exact byte comparisons."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbwatch.llm.batches import iter_chunk_bounds
from kerbwatch.llm.hashing import HASH_BASE, PrefixHashes
from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Chunk sizes for vectorised sorting (in suffixes) and verification (in bytes).
SORT_SUFFIXES = 2**16
VERIFY_BYTES = 2**20


class SuffixSorter:
    """Sorts suffixes of ``data`` within buckets, comparing the first ``depth`` bytes of each.

    ``hashes`` must be loaded with ``data``. All suffixes in a bucket must have the same depth.
    """

    def __init__(self, data: np.ndarray, hashes: PrefixHashes):
        self.data, self.hashes = data, hashes

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Find each pair's longest common prefix (LCP) length, up to its depth, by binary search on hashes."""
        sums = self.hashes.sums
        inverses = self.hashes.inverses
        left_scale = inverses[left]
        right_scale = inverses[right]
        start_diff = sums[left] * left_scale - sums[right] * right_scale
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(depths.max(initial=0)).bit_length())):
            probe = np.minimum(lcp + (1 << bit), depths)
            hashes_match = (
                sums[left + probe] * left_scale - sums[right + probe] * right_scale
                == start_diff
            )
            np.maximum(lcp, probe * hashes_match, out=lcp)
        return lcp

    def _not_after(
        self, left: np.ndarray, right: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        lcp = self.common_extension(left, right, depths - 1)
        return self.data[left + lcp] <= self.data[right + lcp]

    def sort(
        self, starts: np.ndarray, depths: np.ndarray, bucket_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the indices that stably sort the suffixes within each bucket.

        Runs of 1, 2, 4 ... suffixes are merged bottom-up in all buckets at once. Binary search finds each
        right-run suffix's insertion point in the left run, and left-run suffixes fill the remaining slots.
        """
        sizes = np.diff(bucket_offsets)
        order = np.arange(len(starts))
        slots = np.arange(len(starts))
        bucket_size = np.repeat(sizes, sizes)
        pos_in_bucket = slots - np.repeat(bucket_offsets[:-1], sizes)
        width = 1
        while len(slots := slots[bucket_size[slots] > width]):
            in_right_run = (pos_in_bucket[slots] & width) > 0
            right_slots = slots[in_right_run]
            right_indices = order[right_slots]
            left_indices = order[slots[~in_right_run]]
            right_starts = starts[right_indices]
            right_depths = depths[right_indices]
            cursor = right_slots - pos_in_bucket[right_slots] % (2 * width)
            for step in [
                *(width >> shift for shift in range(1, width.bit_length())),
                1,
            ]:
                cursor += step * self._not_after(
                    starts[order[cursor + step - 1]], right_starts, right_depths
                )
            # The running maximum keeps target slots distinct even if a hash collision corrupts the search.
            targets = np.maximum.accumulate(cursor) + pos_in_bucket[right_slots] % width
            is_free = np.ones(len(starts), bool)
            is_free[targets] = False
            order[targets], order[slots[is_free[slots]]] = right_indices, left_indices
            width *= 2
        return order

    def _compare_bytes(
        self, left: np.ndarray, right: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Compare suffix pairs bytewise: negative if left < right, zero if equal, otherwise positive."""
        mismatch_offsets = np.empty(len(left), np.int64)
        for depth in np.flatnonzero(np.bincount(depths)):
            windows = sliding_window_view(self.data, depth)
            pairs = np.flatnonzero(depths == depth)
            for chunk in np.array_split(pairs, len(pairs) * depth // VERIFY_BYTES + 1):
                mismatch_offsets[chunk] = (
                    windows[left[chunk]] != windows[right[chunk]]
                ).argmax(axis=1)
        return (
            self.data[left + mismatch_offsets].astype(np.int16)
            - self.data[right + mismatch_offsets]
        )

    def _verified_repeats(
        self, starts: np.ndarray, depths: np.ndarray, bucket_offsets: np.ndarray
    ) -> np.ndarray:
        non_first_slots = np.delete(np.arange(len(starts)), bucket_offsets[:-1])
        while True:
            order = self.sort(starts, depths, bucket_offsets)
            previous = order[non_first_slots - 1]
            current = order[non_first_slots]
            signs = self._compare_bytes(
                starts[previous], starts[current], depths[current]
            )
            if np.all((signs < 0) | (signs == 0) & (previous < current)):
                return current[signs == 0]
            # Only a hash collision can produce an incorrect order, so retry with a different base.
            self.hashes = PrefixHashes(
                (self.hashes.base * HASH_BASE + 2) % 2**64
            ).load(self.data)

    def repeats(
        self, starts: np.ndarray, depths: np.ndarray, bucket_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of suffixes that equal, up to their depth, an earlier entry in the same bucket."""
        is_duplicate = np.zeros(len(starts), bool)
        for lo, hi in iter_chunk_bounds(bucket_offsets, SORT_SUFFIXES):
            chunk = slice(bucket_offsets[lo], bucket_offsets[hi])
            dup_indices = self._verified_repeats(
                starts[chunk], depths[chunk], bucket_offsets[lo : hi + 1] - chunk.start
            )
            is_duplicate[chunk.start + dup_indices] = True
        return is_duplicate
