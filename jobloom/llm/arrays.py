"""Vectorised operations on Arrow batches of text, avoiding Python loops over bytes or words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def sliding_view(values: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view with one wider ``dtype`` item per position of ``values``, zero-padded at the end."""
    padded = np.concatenate([values, np.zeros(np.dtype(dtype).itemsize, values.dtype)])
    return np.ndarray(len(values), dtype, padded, strides=values.itemsize)


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from non-null strings or binary values."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray, field: str | None = None) -> "Ragged":
        """Build a ragged array from numeric lists, or from one field of struct lists. Null lists become empty rows."""
        values = lists.flatten().field(field) if field else lists.flatten()
        return cls(
            values.to_numpy(),
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for row in np.split(values, self.offsets[1:-1]):
            row.sort()
        is_first = changes(values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return Ragged(values[is_first], sizes_to_offsets(is_first)[self.offsets])

    def following(self) -> np.ndarray:
        """Return each value's successor within its row, or 0 at the end of the row."""
        shifted = np.roll(self.values, -1)
        shifted[self.offsets[1:][self.sizes > 0] - 1] = 0
        return shifted

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        non_empty = self.sizes > 0
        sums = np.zeros(len(non_empty), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def without(self, starts: np.ndarray, stops: np.ndarray) -> "Ragged":
        """Remove the ``[start, stop)`` spans of values. Spans must be sorted and must not cross row boundaries."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(self.values)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_counts = sizes_to_offsets(stops - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Ragged(self.values[keep_mask], self.offsets - removed_counts)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_texts(self, data_type: pa.DataType) -> pa.Array:
        """Convert rows of bytes to an Arrow string or binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(data_type)


class Words(NamedTuple):
    """Byte spans of words delimited by space, tab, line feed, vertical tab, form feed or carriage return.

    Word ``i`` is ``data[starts[i]:stops[i]]``, and ``offsets`` gives each text's range of word indices.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        data, boundaries = texts
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        before, after = in_word[:-1], in_word[1:]
        is_start = after & ~before
        is_end = before & ~after
        is_start[boundaries], is_end[boundaries] = after[boundaries], before[boundaries]
        starts = np.flatnonzero(is_start)
        return cls(
            data, starts, np.flatnonzero(is_end), np.searchsorted(starts, boundaries)
        )

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
        block_counts = (self.stops - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, block_counts) + 8 * ranges(
            np.zeros_like(block_counts), block_counts
        )
        remaining_bytes = (np.repeat(self.stops, block_counts) - block_starts).view(
            np.uint64
        )
        blocks = sliding_view(self.data, "<u8")[block_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return Ragged(
            Ragged(
                mix(blocks + remaining_bytes * GOLDEN_GAMMA),
                sizes_to_offsets(block_counts),
            ).sums(),
            self.offsets,
        )
