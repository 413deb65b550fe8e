"""Minimizer sampling to reduce the number of suffixes that need to be sorted.

A *window* is any ``length`` consecutive bytes of a text. Its *anchor* is a substring just over half
as long, determined only by the window's content, so identical windows have identical anchors at
the same offset. Consecutive windows usually share an anchor, and each such run forms an *excerpt*.
Anchors are selected with the mod-minimizer of Groot Koerkamp and Pibiri (2024), which samples about
one position in 32 for 100-byte windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Texts are scanned in chunks of this many windows so that the hashes fit in the CPU cache.
CHUNK_WINDOWS = 1 << 16

_GRAM_BYTES = 7
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**24 - 1)


class Excerpts(NamedTuple):
    """Excerpts stored as parallel arrays. Positions are byte offsets in the concatenated texts."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


class AnchorScheme:
    """Anchor selection for windows of ``length`` bytes.

    An anchor has ``anchor_bytes`` bytes and starts within the first ``reach`` bytes of its window.
    """

    def __init__(self, length: int):
        if length < 1:
            raise ValueError("A window needs at least one byte.")
        self.length = length
        self._gram_bytes = min(_GRAM_BYTES, length)
        self._grams = length - self._gram_bytes + 1
        self.reach = (self._grams + 1) // 2
        self.anchor_bytes = length - self.reach + 1

    def excerpts(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Excerpts]:
        """Yield excerpts of the texts delimited by ``offsets``; ``key`` is a hash of the anchor.

        Every window belongs to exactly one excerpt, and no excerpt crosses a text boundary.
        """
        # Positions where windows start and stop spanning a text boundary.
        breakpoints = np.sort(np.concatenate([offsets - self.length + 1, offsets]))
        for base in range(0, len(data) - self.length + 1, CHUNK_WINDOWS):
            hashes = self._gram_hashes(
                data[base : base + CHUNK_WINDOWS + self.length - 1]
            )
            anchors = self._anchors(hashes)
            is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
            is_boundary[
                breakpoints[
                    slice(*breakpoints.searchsorted([base, base + len(anchors)]))
                ]
                - base
            ] = True
            bounds = np.flatnonzero(is_boundary)
            start = base + bounds[:-1]
            end = base + bounds[1:] + self.length - 1
            row = offsets.searchsorted(start, "right") - 1
            in_bounds = end <= offsets[row + 1]
            anchor = anchors[bounds[:-1][in_bounds]]
            key = self._keys(hashes, anchor)
            yield Excerpts(
                row[in_bounds], start[in_bounds], end[in_bounds], base + anchor, key
            )

    def _gram_hashes(self, chunk: np.ndarray) -> np.ndarray:
        padded = np.concatenate([chunk, np.zeros(8, np.uint8)])
        words = np.ndarray(
            len(chunk) - self._gram_bytes + 1, "<u8", padded, strides=(1,)
        )
        # Shift the multiplier so that bytes beyond the n-gram overflow out of the 64-bit product.
        return words * np.uint64(
            (_ODD_MULTIPLIER << 8 * (8 - self._gram_bytes)) % 2**64
        )

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Return the anchor position of each window.

        Its offset in the window is that of the leftmost minimum-hash n-gram, modulo ``reach``.
        """
        positions = np.arange(len(hashes))
        minima = hashes & ~_POSITION_MASK | positions.view(np.uint64)
        span = 1
        while span < self._grams:
            step = min(span, self._grams - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        min_positions = (minima & _POSITION_MASK).view(np.int64)
        return min_positions - self.reach * (
            min_positions - positions[: len(min_positions)] >= self.reach
        )

    def _keys(self, hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        last_offset = self.anchor_bytes - self._gram_bytes
        keys = hashes[anchors + last_offset]
        for offset in range(0, last_offset, self._gram_bytes):
            keys = (keys ^ keys >> 29) * np.uint64(_ODD_MULTIPLIER) + hashes[
                anchors + offset
            ]
        return keys.view(np.int64)
