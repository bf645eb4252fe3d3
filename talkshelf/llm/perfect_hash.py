"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009).
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import xxhash

from talkshelf.llm.arrays import changes, combine_hashes, find_runs


class PerfectHash:
    """Maps ``n`` distinct keys to ``n`` slots without collisions, so a lookup takes one probe.

    Keys are hashed into buckets. A multi-key bucket stores the seed that maps its keys to free
    slots; a single-key bucket stores the bitwise complement of one of the remaining slots.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = _hash_strings(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs one or more keys, all different")
        self._size = np.uint64(len(keys))
        self._seeds = np.zeros(len(keys), np.int32)
        hashes = hashes[np.argsort(hashes % self._size)]
        buckets = hashes % self._size
        starts, sizes = find_runs(changes(buckets))
        is_free = np.ones(len(keys), bool)
        for size, start in sorted(
            zip(sizes[sizes > 1], starts[sizes > 1]), reverse=True
        ):
            self._seeds[buckets[start]] = self._place(
                hashes[start : start + size], is_free
            )
        self._seeds[buckets[starts[sizes == 1]]] = ~np.flatnonzero(is_free)
        self._numbers = np.argsort(self.slots(keys)).astype(np.int32)
        self._keys = np.array(keys, object)[self._numbers]

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot."""
        hashes = _hash_strings(keys)
        seeds = self._seeds[hashes % self._size]
        displaced_slots = combine_hashes(hashes, seeds.astype(np.uint64)) % self._size
        return np.where(seeds < 0, ~seeds, displaced_slots.astype(np.int64))

    def find(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return each string's index in the original key sequence, or -1 if it is not a key."""
        slots = self.slots(strings)
        return np.where(
            self._keys[slots] == np.array(strings, object), self._numbers[slots], -1
        )

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        """Find a seed that maps these hashes to distinct free slots, and mark them as occupied."""
        for first_seed in count(0, 16):
            seeds = np.arange(first_seed, first_seed + 16, dtype=np.uint64)
            candidate_slots = combine_hashes(hashes, seeds[:, None]) % self._size
            for row in np.flatnonzero(is_free[candidate_slots].all(axis=1)):
                if len(set(candidate_slots[row].tolist())) == len(hashes):
                    is_free[candidate_slots[row]] = False
                    return first_seed + int(row)


def _hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))
