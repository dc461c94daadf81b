"""Minimal perfect hashing of byte strings, using the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import xxhash

from layerwatch.llm.batches import find_run_boundaries, mix_bits


class PerfectHash:
    """Maps ``n`` distinct keys one-to-one onto slots 0 to ``n - 1``. Unknown keys map to an arbitrary slot.

    Keys are hashed into ``n`` buckets. Each bucket stores a salt that maps its keys to free slots. A single-key bucket
    instead stores the slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = _hash_strings(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs one or more distinct keys")
        self._size = np.uint64(len(keys))
        self._salts = np.zeros(len(keys), np.int64)

        hashes = hashes[np.argsort(hashes % self._size)]
        bounds = find_run_boundaries(hashes % self._size)
        sizes = np.diff(bounds)
        buckets = hashes[bounds[:-1]] % self._size
        occupied: set[int] = set()
        for bucket_idx in np.argsort(-sizes, kind="stable")[
            : np.count_nonzero(sizes > 1)
        ]:
            bucket_hashes = hashes[bounds[bucket_idx] : bounds[bucket_idx + 1]]
            for salt in count():
                slots = set(self._salted(bucket_hashes, np.uint64(salt)).tolist())
                if len(slots) == len(bucket_hashes) and occupied.isdisjoint(slots):
                    break
            occupied |= slots
            self._salts[buckets[bucket_idx]] = salt
        self._salts[buckets[sizes == 1]] = ~np.setdiff1d(
            np.arange(len(keys)), np.fromiter(occupied, int)
        )

    def slots(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the slot for each string."""
        hashes = _hash_strings(strings)
        salts = self._salts[hashes % self._size]
        return np.where(
            salts < 0,
            ~salts,
            self._salted(hashes, salts.view(np.uint64)).view(np.int64),
        )

    def _salted(self, hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return mix_bits(mix_bits(hashes + salts)) % self._size


def _hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))
