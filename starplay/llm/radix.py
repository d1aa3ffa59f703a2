"""Depth-limited radix sort of suffixes, most significant digit first."""

from __future__ import annotations

import numpy as np

from starplay.llm.arrays import mark_group_starts

DIGIT_BYTES = 8


def extract_digits(data: np.ndarray) -> np.ndarray:
    """Return the big-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1)


def find_duplicate_windows(
    data: np.ndarray, suffixes: np.ndarray, group_keys: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes and return those that are still tied.

    ``suffixes`` are offsets into ``data``, sorted by ``group_keys``; suffixes with different keys
    are known to differ. Each pass sorts and splits every group by the next digit, then drops
    singleton groups. The remaining suffixes start the ``depth``-byte windows that occur more than
    once. They are returned by group, in input order within each, along with a mask that marks the
    first of each group.
    """
    digit_at = extract_digits(data)
    is_group_start = mark_group_starts(group_keys)
    for offset in range(0, depth, DIGIT_BYTES):
        unused_bits = 8 * max(0, offset + DIGIT_BYTES - depth)
        digits = digit_at[suffixes + offset] >> np.uint64(unused_bits)
        group_ids = np.cumsum(is_group_start)
        # Skip groups whose suffixes all share this digit, as they are already sorted.
        needs_sort = np.zeros(len(group_ids) + 1, bool)
        needs_sort[group_ids[mark_group_starts(digits) & ~is_group_start]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        order = unsorted_idx[
            np.lexsort((digits[unsorted_idx], group_ids[unsorted_idx]))
        ]
        suffixes = suffixes.copy()
        suffixes[unsorted_idx], digits[unsorted_idx] = suffixes[order], digits[order]
        is_group_start |= mark_group_starts(digits)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes, is_group_start
