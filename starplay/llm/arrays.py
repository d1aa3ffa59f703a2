"""Small NumPy and Arrow steps that the operators share inside their tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets from 0 at which they begin and end."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_buffer(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two neighbouring offsets, which count values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and each row that differs from the one before it."""
    marks = np.ones(len(columns[0]), bool)
    marks[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return marks


def portions(weights: np.ndarray, limit: int) -> list[slice]:
    """Cut a sequence into slices that weigh less than ``limit`` without their last item."""
    starts = np.flatnonzero(
        mark_group_starts(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(weights)])
    ]


def find(keys: np.ndarray | pa.Array, among: np.ndarray | pa.Array) -> np.ndarray:
    """The first place of each key in ``among``, or -1."""
    return pc.index_in(keys, pa.array(among)).fill_null(-1).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one. The constants are those of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    listed = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, listed), np.uint64, len(listed))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts: runs of anything but ASCII white space, with A to Z lowered."""

    distinct: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Text ``i`` consists of the words ``distinct[places[offsets[i] : offsets[i + 1]]]``."""
        lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        )
        words = lists.flatten()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        # A blank text splits into one empty word.
        blanks = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        encoded = words.dictionary_encode()
        places = np.delete(encoded.indices.to_numpy(), blanks)
        return cls(
            encoded.dictionary, places, offsets - np.searchsorted(blanks, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)
