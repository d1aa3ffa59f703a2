"""Minimizer-based partitioning that co-locates identical text windows without copying each one.

A window's anchor (minimizer) is its short substring with the smallest hash. Identical windows have
the same anchor, and adjacent windows usually share one. Each run of windows with the same anchor
is shuffled as a single text chunk, so the shuffle is a little over three times the corpus size.

To handle skew, an anchor that is too frequent for one task is extended by half of the remaining
window length, on whichever side has room. This depends only on the window's content, so identical
windows still land in the same bucket. It can repeat until the anchor spans the whole window.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starplay.llm.arrays import mark_group_starts, mix64, concat_ranges
from starplay.llm.packets import concat_records, make_records
from starplay.llm.radix import DIGIT_BYTES, extract_digits

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)

# A run of windows [first, end), with the position and hash of their shared anchor.
_RUN_DTYPE = np.dtype(
    [("first", "i8"), ("end", "i8"), ("anchor", "i8"), ("hash", "u8")]
)


def _hash_windows(
    digits: np.ndarray, positions: np.ndarray | slice, width: int
) -> np.ndarray:
    """Hash the ``width`` bytes starting at each position."""
    hashes = np.uint64(width)
    for offset in range(0, width, DIGIT_BYTES):
        unused_bits = np.uint64(8 * max(0, offset + DIGIT_BYTES - width))
        hashes = (hashes ^ digits[offset:][positions] >> unused_bits) * _HASH_MULTIPLIER
        hashes ^= hashes >> _HALF_BITS
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class AnchorChunker:
    """Splits texts into chunks of ``depth``-byte windows that share an anchor.

    ``hot`` holds the sorted hashes of anchors that are too frequent for one task.
    """

    depth: int
    buckets: int
    hot: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    @property
    def stretch(self) -> np.dtype:
        """The chunk dtype, including start offset, window count, anchor key and text bytes."""
        location_fields = [
            ("doc_id", "i8"),
            ("start", "i4"),
            ("windows", "i4"),
            ("is_copy", "?"),
        ]
        max_length = 2 * self.depth - self._narrowest
        return np.dtype(
            [
                *location_fields,
                ("key", "u4"),
                ("bucket", "u4"),
                ("text", "u1", (max_length,)),
            ]
        )

    def stretches(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks and anchor hashes of flattened texts that begin at ``starts``.

        Every text must have at least one window. Each window belongs to exactly one chunk.
        """
        digits = extract_digits(data).astype(np.uint64)
        runs = self._with_cool_anchors(digits, self._runs(digits, offsets))
        run_starts = runs["first"]
        window_counts = runs["end"] - runs["first"]
        text_indices = np.searchsorted(offsets, run_starts, "right") - 1
        max_length = self.stretch["text"].itemsize
        text = sliding_window_view(np.pad(data, (0, max_length)), max_length)[
            run_starts
        ]
        text[:, self.depth :] *= (
            np.arange(1, max_length - self.depth + 1) < window_counts[:, None]
        )
        mixed_hashes = mix64(runs["hash"])
        records = make_records(
            self.stretch,
            len(runs),
            doc_id=doc_ids[text_indices],
            start=starts[text_indices] + run_starts - offsets[text_indices],
            windows=window_counts,
            key=mixed_hashes >> _HALF_BITS,
            bucket=mixed_hashes % np.uint64(self.buckets),
            text=text,
        )
        return records, runs["hash"]

    @property
    def _narrowest(self) -> int:
        return max(1, self.depth // 6)

    def _runs(self, digits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        num_candidates = len(digits) - self._narrowest + 1
        hashes = _hash_windows(digits, slice(num_candidates), self._narrowest)
        # Store the position in the low 32 bits to break hash ties by leftmost position.
        sort_keys = hashes << _HALF_BITS | np.arange(num_candidates, dtype=np.uint64)
        minimizers = _sliding_min(sort_keys, self.depth - self._narrowest + 1)
        is_within_text = np.ones(len(minimizers), bool)
        crossing_counts = np.full(len(offsets) - 2, self.depth - 1)
        is_within_text[
            concat_ranges(offsets[1:-1] - self.depth + 1, crossing_counts)
        ] = False
        is_run_start = mark_group_starts(minimizers, is_within_text)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        anchors = (minimizers[run_starts] & _LOW_HALF_MASK).astype(np.int64)
        run_ends = np.append(run_starts[1:], len(minimizers))
        runs = make_records(
            _RUN_DTYPE,
            len(run_starts),
            first=run_starts,
            end=run_ends,
            anchor=anchors,
            hash=hashes[anchors],
        )
        return runs[is_within_text[run_starts]]

    def _with_cool_anchors(self, digits: np.ndarray, runs: np.ndarray) -> np.ndarray:
        final_runs, width = [], self._narrowest
        while len(self.hot) and len(runs) and width < self.depth:
            is_hot = (
                self.hot[np.searchsorted(self.hot[:-1], runs["hash"])] == runs["hash"]
            )
            final_runs.append(runs[~is_hot])
            left = runs[is_hot]
            right = runs[is_hot]
            extra_width = -(-(self.depth - width) // 2)
            split_points = np.clip(
                left["anchor"] - extra_width + 1, left["first"], left["end"]
            )
            left["end"] = right["first"] = split_points
            left["anchor"] -= extra_width
            runs = concat_records([left, right], _RUN_DTYPE)
            width = width + extra_width
            runs = runs[runs["first"] < runs["end"]]
            runs["hash"] = _hash_windows(digits, runs["anchor"], width)
        return concat_records([*final_runs, runs], _RUN_DTYPE)
