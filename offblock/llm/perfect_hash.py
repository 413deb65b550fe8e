"""A minimal perfect hash table built with hash-and-displace (Belazzougui et al., 2009)."""

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHashTable:
    """A static mapping that stores n byte strings in exactly n slots, with one probe per lookup.

    The primary hash selects a bucket. Each bucket stores either the seed of a collision-free
    secondary hash or, if it has a single key, that key's slot encoded as a negative number.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        size = self._size = max(len(entries), 1)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in entries:
            buckets[xxh3_64_intdigest(key) % size].append(key)

        self._seeds = [0] * size
        self.keys: list[bytes | None] = [None] * size
        free_slots = (slot for slot in range(size) if self.keys[slot] is None)
        for bucket_index, bucket in sorted(
            enumerate(buckets), key=lambda item: -len(item[1])
        ):
            if len(bucket) == 1:
                slots = [next(free_slots)]
                self._seeds[bucket_index] = ~slots[0]
            else:
                self._seeds[bucket_index], slots = self._displace(bucket)
            for key, slot in zip(bucket, slots):
                self.keys[slot] = key
        self._values = [entries.get(key) for key in self.keys]

    def _displace(self, bucket: list[bytes]) -> tuple[int, list[int]]:
        for seed in count(1):
            slots = [xxh3_64_intdigest(key, seed) % self._size for key in bucket]
            if len(set(slots)) == len(slots) and all(
                self.keys[slot] is None for slot in slots
            ):
                return seed, slots

    def get(self, key: bytes) -> int | None:
        """Return the value for ``key``, or None. Checks the stored key to avoid false positives."""
        seed = self._seeds[xxh3_64_intdigest(key) % self._size]
        slot = ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size
        return self._values[slot] if self.keys[slot] == key else None
