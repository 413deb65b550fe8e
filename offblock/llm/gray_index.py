"""Find near-duplicate fingerprints within a block using a Gray-order hierarchical index.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce" (2015). When sorted by Gray rank, adjacent fingerprints share many bits. Each node
of a tree built over that order stores the bits common to all fingerprints in its subtree,
excluding bits already stored by an ancestor. A search accumulates the Hamming distance as it
descends and prunes a subtree as soon as the distance exceeds the threshold.
"""

from typing import NamedTuple

import numpy as np

from offblock.llm.workers import concat_ranges, offsets_in_runs, run_ids

FAN_OUT = 4

# Approximate limit on the (fingerprint, node) pairs that one search holds in memory.
SEARCH_PAIRS = 1 << 20


class _Level(NamedTuple):
    """One tree level as parallel arrays. Each node spans positions ``first`` through ``last``."""

    mask: np.ndarray
    pattern: np.ndarray
    first: np.ndarray
    last: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayIndex:
    """Index of unsigned fingerprints with one tree per group. Group IDs must be contiguous from 0.

    All positions refer to the ``fingerprints`` attribute, which is sorted by group and Gray rank.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), groups))
        self.fingerprints = fingerprints[order]
        self._groups = groups[order]

        positions = np.arange(len(order))
        and_bits = or_bits = self.fingerprints
        full_mask = ~np.zeros_like(and_bits)
        ones = np.ones_like(order)
        self._levels = [
            _Level(full_mask, and_bits, positions, positions, positions, ones)
        ]
        groups = self._groups
        while len(groups) > groups[-1] + 1:
            child_level = self._levels[0]
            first_child = np.flatnonzero(offsets_in_runs(groups) % FAN_OUT == 0)
            counts = np.diff(first_child, append=len(groups))
            and_bits = np.bitwise_and.reduceat(and_bits, first_child)
            or_bits = np.bitwise_or.reduceat(or_bits, first_child)
            shared_mask = and_bits | ~or_bits
            child_level.mask[:] &= ~np.repeat(shared_mask, counts)
            first = child_level.first[first_child]
            last = child_level.last[first_child + counts - 1]
            self._levels.insert(
                0, _Level(shared_mask, and_bits, first, last, first_child, counts)
            )
            groups = groups[first_child]

    def links(
        self, positions: np.ndarray, max_distance: int, roots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return edges from ``positions`` to later same-group positions within ``max_distance``.

        Positions with equal ``roots`` are already connected. Subtrees entirely within the query's
        component are pruned, which avoids all-pairs comparison in dense near-duplicate clusters.
        """
        nodes = self._groups[positions]
        distance = np.zeros(len(positions), np.uint8)
        root_runs = run_ids(roots)
        for level in self._levels:
            diff_bits = (
                self.fingerprints[positions] ^ level.pattern[nodes]
            ) & level.mask[nodes]
            distance = distance + np.bitwise_count(diff_bits)
            first = level.first[nodes]
            last = level.last[nodes]
            has_other_root = (roots[last] != roots[positions]) | (
                root_runs[first] < root_runs[last]
            )
            active = (distance <= max_distance) & (last > positions) & has_other_root
            counts = level.children[nodes[active]]
            positions = positions[active].repeat(counts)
            distance = distance[active].repeat(counts)
            nodes = concat_ranges(level.first_child[nodes[active]], counts)
        return positions, nodes

    def components(self, max_distance: int) -> np.ndarray:
        """Label each position with the smallest position in its connected component, per group."""
        roots = np.arange(len(self.fingerprints))
        cum_pairs = np.cumsum(np.bincount(self._groups)[self._groups])
        batches = np.split(
            roots.copy(), np.flatnonzero(np.diff(cum_pairs // SEARCH_PAIRS)) + 1
        )
        for positions in batches:
            roots = _union_components(
                roots, *self.links(positions, max_distance, roots)
            )
        return roots


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
