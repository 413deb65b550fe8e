"""Sparse suffix array construction for a block of bytes, using hash-based comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the
longest common prefix (LCP) of two suffixes and the next byte determines their order. A merge sort
vectorizes the comparisons at each level. The order is then verified against the raw bytes, and the
sort is retried with a new hash base if a collision corrupted it, so the result is exact.
"""

from functools import lru_cache
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from offblock.llm.workers import offsets_in_runs

MODULUS = 2**31 - 1
_HEAD_BYTES = 8


@lru_cache(maxsize=4)
def _powers(base: int, bits: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    for _ in range(bits):
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), modulus) % modulus]
        )
    return powers.astype(np.uint32)


class PrefixHashes:
    """Polynomial hashes of every prefix of ``data``."""

    def __init__(self, data: np.ndarray, base: int):
        self._powers = _powers(base, len(data).bit_length(), MODULUS)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(
            data, self._powers[: len(data)], out=self._sums[1:], dtype=np.uint64
        )
        np.cumsum(self._sums, out=self._sums)

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length at positions ``a`` and ``b``, capped at ``limit``."""
        low, high = np.zeros_like(limit), limit.copy()
        # Exact duplicates are common, so probe the full length first.
        active, probe = np.arange(len(limit)), limit
        while len(active):
            pos_a, pos_b = a[active], b[active]
            is_match = self._shifted(pos_a, probe, pos_b) == self._shifted(
                pos_b, probe, pos_a
            )
            low[active[is_match]] = probe[is_match]
            high[active[~is_match]] = probe[~is_match] - 1
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active] + 1) // 2
        return low

    def _shifted(
        self, start: np.ndarray, length: np.ndarray, shift: np.ndarray
    ) -> np.ndarray:
        substring_hash = (self._sums[start + length] - self._sums[start]) % MODULUS
        return substring_hash * self._powers[shift] % MODULUS


class SuffixArray:
    """Sorted suffixes of ``data`` that begin at ``starts``, truncated to ``lengths`` bytes.

    ``order`` holds the suffix indices in ascending lexicographic order, with ties in input order.
    ``shared`` is the LCP array: the common prefix length of each adjacent pair in that order.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._width = max(int(lengths.max()) + 1, _HEAD_BYTES)
        self._data = np.concatenate([data, np.zeros(self._width, np.uint8)])
        self._starts, self._lengths = starts, lengths
        for attempt in count():
            base = int(np.random.default_rng(attempt).integers(2, MODULUS))
            self.order = self._mergesort(PrefixHashes(self._data, base))
            self.shared = self._compare_neighbours_bytewise()
            if self._is_at_most(self.order[:-1], self.order[1:], self.shared).all():
                break

    def classes(self, prefix: int | None = None) -> np.ndarray:
        """Return equivalence class IDs by the first ``prefix`` bytes (whole suffix if None)."""
        if prefix is None:
            prefix = np.maximum(
                self._lengths[self.order[:-1]], self._lengths[self.order[1:]]
            )
        class_ids = np.zeros(len(self.order), np.int64)
        class_ids[self.order[1:]] = np.cumsum(self.shared < prefix)
        return class_ids

    def _mergesort(self, hashes: PrefixHashes) -> np.ndarray:
        """Bucket the suffixes by their leading bytes, then merge sort all buckets bottom-up."""
        heads = sliding_window_view(self._data, _HEAD_BYTES)[self._starts]
        heads = (
            (heads * (np.arange(_HEAD_BYTES) < self._lengths[:, None]))
            .view(">u8")
            .ravel()
        )
        order = np.argsort(heads, kind="stable")
        bucket_offsets = offsets_in_runs(heads[order])
        for level in range(int(bucket_offsets.max()).bit_length()):
            order = self._merge(hashes, order, bucket_offsets, 1 << level)
        return order

    def _merge(
        self,
        hashes: PrefixHashes,
        order: np.ndarray,
        bucket_offsets: np.ndarray,
        run_length: int,
    ) -> np.ndarray:
        """Merge pairs of sorted runs by binary searching the left run for each right-run suffix."""
        is_right = bucket_offsets & run_length > 0
        right = np.flatnonzero(is_right)
        offset_in_run = bucket_offsets[right] % run_length
        high = right - offset_in_run
        low = high - run_length
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            a, b = order[middle], order[right[active]]
            limit = np.minimum(self._lengths[a], self._lengths[b])
            lcp = hashes.common_extension(self._starts[a], self._starts[b], limit)
            sorts_after = self._is_at_most(a, b, lcp)
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]

        merged = np.full_like(order, -1)
        # The running maximum only matters after a hash collision, where it keeps indices unique.
        merged[np.maximum.accumulate(low) + offset_in_run] = order[right]
        merged[merged < 0] = order[~is_right]
        return merged

    def _is_at_most(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        is_byte_less = (
            self._data[self._starts[a] + lcp] < self._data[self._starts[b] + lcp]
        )
        return (lcp == self._lengths[a]) | ((lcp < self._lengths[b]) & is_byte_less)

    def _compare_neighbours_bytewise(self) -> np.ndarray:
        suffixes = sliding_window_view(self._data, self._width)[
            self._starts[self.order]
        ]
        mismatches = suffixes[1:] != suffixes[:-1]
        mismatches[:, -1] = True
        lengths = self._lengths[self.order]
        return np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
