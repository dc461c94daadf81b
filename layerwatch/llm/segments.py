"""Split texts into overlapping segments such that identical byte windows fall in segments with the same anchor.

A window's anchor is its minimiser: the short substring with the lowest hash. It depends only on the window's bytes.
Consecutive windows usually share an anchor, and those that do form one segment.

In a periodic run with a short period, each period starts a new, identical segment. The run can be collapsed into two
segments: the first, and a second that represents all the rest.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from layerwatch.llm.batches import mix_bits

_WORD_BYTES = 8
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte range within that text, anchor hash and content hash.

    ``surplus`` is the number of bytes from a segment's end to the end of the last duplicate collapsed into it.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    surplus: np.ndarray


def cut(texts: Sequence[bytes], window_size: int, fold_runs: bool = False) -> Segments:
    """Split texts of at least ``window_size`` bytes each into segments. Every window belongs to exactly one segment."""
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    hashes, width = _substring_hashes(data, window_size // 3)
    positions = np.arange(len(hashes), dtype=np.uint64)
    minimisers = _sliding_minimum(
        hashes & ~_LOW_32_BITS_MASK | positions, window_size - width + 1
    )

    is_segment_start = np.r_[True, minimisers[1:] != minimisers[:-1]]
    is_segment_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_segment_start)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.r_[starts[1:], len(minimisers)] + window_size - 1, offsets[text_indices + 1]
    )
    has_full_window = ends - starts >= window_size
    text_indices, starts, ends = (
        text_indices[has_full_window],
        starts[has_full_window],
        ends[has_full_window],
    )

    anchors = hashes[minimisers[starts] & _LOW_32_BITS_MASK].view(np.int64)
    run_ends = ends
    if fold_runs:
        is_duplicate = _equals_previous(
            np.frombuffer(data, np.uint8), text_indices, starts, ends, anchors
        )
        retained = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
        run_ends = ends[np.r_[retained[1:], len(ends)] - 1]
        text_indices, starts, ends, anchors = (
            text_indices[retained],
            starts[retained],
            ends[retained],
            anchors[retained],
        )

    content_hashes = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    content_hashes = np.array(content_hashes, np.uint64).view(np.int64)
    return Segments(
        text_indices,
        starts - offsets[text_indices],
        ends - starts,
        anchors,
        content_hashes,
        run_ends - ends,
    )


def _equals_previous(
    data: np.ndarray,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray,
) -> np.ndarray:
    """Return a mask of the segments that are byte-identical to the previous segment in the same text."""
    is_equal = (
        (anchors[1:] == anchors[:-1])
        & (text_indices[1:] == text_indices[:-1])
        & (np.diff(starts) == np.diff(ends))
    )
    for first, last in np.flatnonzero(
        np.diff(is_equal, prepend=False, append=False)
    ).reshape(-1, 2):
        region = data[starts[first] : ends[last]]
        period = starts[first + 1] - starts[first]
        mismatches = starts[first] + np.flatnonzero(region[:-period] != region[period:])
        is_equal[first:last] = np.searchsorted(
            mismatches, starts[first:last]
        ) == np.searchsorted(mismatches, ends[first:last])
    return np.r_[False, is_equal]


def _substring_hashes(data: bytes, max_width: int) -> tuple[np.ndarray, int]:
    """Return the hashes of all fixed-width substrings and the width, doubled from a machine word up to ``max_width``."""
    hashes = mix_bits(np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1))
    width = _WORD_BYTES
    while 2 * width <= max_width:
        hashes = mix_bits(hashes[:-width] * np.uint64(2 * width + 1) + hashes[width:])
        width *= 2
    return hashes, width


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
