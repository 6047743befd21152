"""Ragged arrays: variable-length rows in one flat array, for vectorized processing with NumPy."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the bijective SplitMix64 mixer."""
    bits = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        bits ^= bits >> np.uint64(shift)
        bits *= multiplier
    return bits ^ (bits >> np.uint64(31))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def batch_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight up to ``limit``, or one oversized element."""
    totals, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Values are numbers or Arrow strings."""

    values: np.ndarray | pa.Array
    offsets: np.ndarray

    @classmethod
    def of_sizes(
        cls, values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
    ) -> "Ragged":
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an Arrow array of numeric lists. A null list becomes an empty row."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(), sizes)

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build a zero-copy view of the UTF-8 bytes of non-null Arrow strings."""
        if not len(strings):
            return cls.of_sizes(np.empty(0, np.uint8), [])
        strings = strings.cast(pa.large_binary())
        _, offset_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray | pa.Array:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.sizes)

    def holding(self, values: np.ndarray | pa.Array) -> "Ragged":
        """Return a ragged array with the same offsets and the given ``values``."""
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return Ragged.of_sizes(self.values.take(concat_ranges(starts, sizes)), sizes)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        return Ragged(
            self.values.take(np.flatnonzero(mask)), sizes_to_offsets(mask)[self.offsets]
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def joined(self, groups: "Ragged") -> "Ragged":
        """Concatenate the rows of each group. Expects one row per value of ``groups``."""
        return Ragged(self.values, self.offsets[groups.offsets])

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``amounts``, which has one entry per value."""
        totals = np.zeros(
            len(self), np.int64 if amounts.dtype == bool else amounts.dtype
        )
        nonempty = self.sizes > 0
        totals[nonempty] = np.add.reduceat(
            amounts, self.offsets[:-1][nonempty], dtype=totals.dtype
        )
        return totals

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return self.holding(values).keep(is_first)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_strings(self) -> pa.StringArray:
        """Convert rows of UTF-8 bytes to Arrow strings."""
        buffers = map(pa.py_buffer, (self.offsets.astype(np.int32), self.values))
        return pa.StringArray.from_buffers(len(self), *buffers)
