"""Ragged arrays: variable-length rows in one flat array, for vectorised NumPy operations on a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_bytes(cls, strings: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """View the bytes of each string or binary value as a row of ``dtype``. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_code_points(cls, strings: list[str]) -> RaggedArray:
        """Build one row of Unicode code points per string."""
        values = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        return cls.from_lengths(values, [len(string) for string in strings])

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> RaggedArray:
        """Build one row per numeric Arrow list. Null lists become empty rows and null elements become -1."""
        return cls.from_lengths(
            lists.flatten().fill_null(-1).to_numpy(),
            lists.value_lengths().fill_null(0).to_numpy(),
        )

    @classmethod
    def concatenate(cls, arrays: list[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of ``arrays``, casting values to the dtype of the first array."""
        values = np.concatenate(
            [array.values for array in arrays],
            dtype=arrays[0].values.dtype,
            casting="unsafe",
        )
        return cls.from_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary value."""
        buffers = (
            self.offsets.astype(np.int64) * self.values.itemsize,
            np.ascontiguousarray(self.values),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The position of each value within its row."""
        return concat_ranges(0, self.lengths)

    def like(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same row offsets and the given ``values``."""
        return RaggedArray(values, self.offsets)

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return RaggedArray.from_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def merge_rows(self, row_offsets: np.ndarray) -> RaggedArray:
        """Merge the rows between each pair of consecutive ``row_offsets`` into a single row."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning zero for empty rows."""
        non_empty = self.lengths > 0
        reduced = np.zeros(len(self), dtype or self.values.dtype)
        reduced[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=reduced.dtype
        )
        return reduced

    def sums(self) -> np.ndarray:
        """Return the sum of each row as float64."""
        return self.reduce(np.add, np.float64)

    def means(self) -> np.ndarray:
        """Return the mean of each row, or zero for empty rows."""
        return self.sums() / np.maximum(self.lengths, 1)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each row of bytes or code points."""
        return splitmix64(
            self.like(splitmix64(self.positions << 21 | self.values)).reduce(np.add)
        )

    def repeats(self) -> np.ndarray:
        """Return a mask of values that equal the previous value in the same row."""
        is_duplicate = np.zeros(len(self.values) + 1, bool)
        is_duplicate[1:-1] = self.values[1:] == self.values[:-1]
        is_duplicate[self.offsets] = False
        return is_duplicate[:-1]

    def to_sets(self) -> RaggedArray:
        """Sort each row in ascending order and deduplicate its values."""
        sorted_rows = self.like(self.values.copy())
        for start, stop in pairwise(self.offsets.tolist()):
            sorted_rows.values[start:stop].sort()
        return sorted_rows.keep(~sorted_rows.repeats())
