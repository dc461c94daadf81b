"""An enhanced suffix array over short strings, with a stack-based traversal of its LCP interval tree.

Suffixes with a common prefix form an interval of the array. The intervals nest like the internal nodes of a suffix
tree. A left-diverse interval, whose suffixes are not all preceded by the same byte, is a maximal repeat: it cannot be
extended to the right or to the left without losing an occurrence (Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from layerwatch.llm.batches import expand_counts

# Sentinel for the preceding byte: marks the start of a string, or occurrences preceded by different bytes.
LEFT_DIVERSE = -1

_COMPARISON_BATCH_SIZE = 4096


class SuffixArray(NamedTuple):
    """Sorted suffixes: string index, offset, length, preceding byte, and longest common prefix (LCP) with the next."""

    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    left: np.ndarray
    shared: np.ndarray


@dataclass
class LcpInterval:
    """The suffixes ranked ``begin`` up to ``end``, with a common prefix of ``length`` bytes preceded by ``left``.

    ``heads`` holds the rank of each child's earliest suffix in corpus order, and ``earliest`` the earliest of those.
    """

    length: int
    begin: int
    left: int
    heads: list[int]
    end: int = -1
    earliest: int = -1


def build_suffix_array(
    strings: Sequence[bytes], groups: np.ndarray, suffix_counts: np.ndarray
) -> SuffixArray:
    """Sort the first ``suffix_counts`` suffixes of each string. Suffixes from different ``groups`` have an LCP of 0."""
    string_lengths = np.fromiter(map(len, strings), int)
    width = string_lengths.max()
    padded = np.array(strings, f"S{2 * width}").view(np.uint8).reshape(len(strings), -1)
    string_idx, offset = expand_counts(suffix_counts)
    length = string_lengths[string_idx] - offset
    windows = sliding_window_view(padded, width, axis=1)

    # The sort key ends with the length to distinguish padding from real zero bytes.
    sort_keys = np.hstack(
        [
            _to_big_endian_bytes(groups[string_idx]),
            windows[string_idx, offset],
            _to_big_endian_bytes(length),
        ]
    )
    order = np.argsort(sort_keys.view(f"S{sort_keys.shape[1]}").ravel(), kind="stable")
    string_idx = string_idx[order]
    offset = offset[order]
    length = length[order]

    lcp = np.empty(len(order) - 1, int)
    for start in range(0, len(lcp), _COMPARISON_BATCH_SIZE):
        suffixes = windows[
            string_idx[start : start + _COMPARISON_BATCH_SIZE + 1],
            offset[start : start + _COMPARISON_BATCH_SIZE + 1],
        ]
        mismatches = suffixes[1:] != suffixes[:-1]
        lcp[start : start + _COMPARISON_BATCH_SIZE] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), width
        )
    lcp = np.minimum(lcp, np.minimum(length[1:], length[:-1])) * (
        np.diff(groups[string_idx]) == 0
    )
    left_byte = np.where(
        offset > 0, padded[string_idx, offset - 1].astype(int), LEFT_DIVERSE
    )
    return SuffixArray(string_idx, offset, length, left_byte, np.r_[lcp, 0])


def filter_left_diverse_subtrees(suffixes: SuffixArray, min_length: int) -> SuffixArray:
    """Split the tree at depth ``min_length`` and keep only the left-diverse subtrees."""
    matches_next = suffixes.shared >= min_length
    subtree_ids = np.cumsum(np.r_[0, ~matches_next[:-1]])
    is_left_diverse = (suffixes.left == LEFT_DIVERSE) | matches_next & (
        suffixes.left != np.roll(suffixes.left, -1)
    )
    keep_mask = np.bincount(subtree_ids, is_left_diverse)[subtree_ids] > 0
    return SuffixArray(
        *(
            column[keep_mask]
            for column in suffixes._replace(shared=suffixes.shared * matches_next)
        )
    )


def iter_maximal_intervals(
    suffixes: SuffixArray, corpus_order: Sequence[int]
) -> Iterator[LcpInterval]:
    """Traverse the interval tree bottom-up, including leaves, and yield the left-diverse intervals.

    ``corpus_order`` gives each suffix a sort key for its position in the corpus.
    """
    stack: list[LcpInterval] = []
    entries = zip(
        suffixes.length.tolist(), suffixes.left.tolist(), suffixes.shared.tolist()
    )

    def attach_child(length: int, begin: int, left_byte: int, head: int) -> None:
        if not stack or stack[-1].length < length:
            stack.append(LcpInterval(length, begin, left_byte, [head]))
        else:
            stack[-1].heads.append(head)
            if stack[-1].left != left_byte:
                stack[-1].left = LEFT_DIVERSE

    for rank, (length, left_byte, lcp) in enumerate(entries):
        attach_child(length, rank, left_byte, rank)
        while stack and stack[-1].length > lcp:
            interval = stack.pop()
            interval.end, interval.earliest = rank + 1, min(
                interval.heads, key=corpus_order.__getitem__
            )
            if interval.left == LEFT_DIVERSE:
                yield interval
            if stack or lcp:
                attach_child(lcp, interval.begin, interval.left, interval.earliest)


def _to_big_endian_bytes(values: np.ndarray) -> np.ndarray:
    return values.astype(">u4").view(np.uint8).reshape(-1, 4)
