"""Anchor points for Hamming-distance joins of 64-bit fingerprints (Afrati et al., 2012).

The anchors are the codewords of a covering code: three concatenated binary Golay codes, each over one block of the
fingerprint, zero-padded to 23 bits. The Golay code is perfect, so each block is within 3 bits of exactly one
codeword, and these form the fingerprint's *home* anchor. A fingerprint that differs from it in ``d`` bits is then
within the covering radius plus ``d`` of that anchor, with the ``d`` split across the blocks. Replicating every
fingerprint to all anchors in that range therefore gives it a join key in common with each of its neighbours.

There are 2**36 anchors, and at distance 2 about 120 are in range of a fingerprint.
"""

from itertools import combinations

import numpy as np

from layerwatch.llm.batches import expand_counts

# The binary Golay code: generator polynomial, length, check bits and covering radius.
GENERATOR = 0xC75
LENGTH = 23
CHECK_BITS = 11
RADIUS = 3

# Bit offset and width of each of a fingerprint's three blocks.
FINGERPRINT_BLOCKS = ((0, 22), (22, 21), (43, 21))


class CoveringAnchors:
    """Generates anchors for joining fingerprints that differ in at most ``max_distance`` bits."""

    def __init__(self, max_distance: int) -> None:
        self.max_distance = max_distance
        bit_masks = [1 << bit for bit in range(LENGTH)]
        weights = range(RADIUS + max_distance + 1)
        error_patterns = np.array(
            [
                sum(masks)
                for weight in weights
                for masks in combinations(bit_masks, weight)
            ]
        )
        syndromes = _compute_syndromes(error_patterns)
        order = np.argsort(syndromes, kind="stable")

        # An error pattern turns a word into a codeword if their syndromes match. Patterns are sorted by syndrome,
        # then by Hamming weight.
        self._flips = error_patterns[order]
        self._excess = np.maximum(np.bitwise_count(self._flips).astype(int) - RADIUS, 0)
        self._starts = np.searchsorted(syndromes[order], np.arange(1 << CHECK_BITS))
        counts = np.zeros((1 << CHECK_BITS, max_distance + 1), int)
        np.add.at(counts, (syndromes[order], self._excess), 1)
        self._within = counts.cumsum(axis=1)

    def home(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the unique anchor that covers each fingerprint."""
        return self._reach(fingerprints, 0)[1]

    def around(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprint indices and anchors for every anchor within the covering radius plus ``max_distance``."""
        return self._reach(fingerprints, self.max_distance)

    def _reach(
        self, fingerprints: np.ndarray, distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.arange(len(fingerprints))
        anchors = np.zeros_like(indices)
        remaining_distance = np.full_like(indices, distance)
        for shift, width in FINGERPRINT_BLOCKS:
            block = (fingerprints >> shift) & ((1 << width) - 1)
            syndromes = _compute_syndromes(block)[indices]
            row, offset = expand_counts(self._within[syndromes, remaining_distance])
            pattern_idx = self._starts[syndromes[row]] + offset
            indices = indices[row]
            remaining_distance = remaining_distance[row] - self._excess[pattern_idx]
            # The code is cyclic, so a codeword's upper twelve bits identify it.
            anchors = (
                anchors[row] << (LENGTH - CHECK_BITS)
                | (block[indices] ^ self._flips[pattern_idx]) >> CHECK_BITS
            )
        return indices, anchors


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, LENGTH)):
        words = words ^ (words >> bit & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words
