"""Vectorized hashing and slicing for batches of texts packed into a single NumPy array."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIXER = np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given contiguous segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each arbitrary-length slice ``data[start:end]``."""
    blocks = sliding_uint64(data)
    sizes = ends - starts
    hashes = (
        mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    multi_block_ids = np.flatnonzero(sizes > 8)
    extra_block_counts = (sizes[multi_block_ids] - 1) // 8
    slice_ids = np.repeat(multi_block_ids, extra_block_counts)
    byte_offsets = 8 * concat_ranges(1, extra_block_counts)
    extra_blocks = (
        blocks[starts[slice_ids] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[slice_ids] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        slice_ids,
        mix64(mix64(extra_blocks) + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return mix64(hashes)


class RollingHasher:
    """Polynomial rolling hash that uses prefix sums to hash any short range of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        base_inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        self._inverse_powers = np.cumprod(np.full(len(hashes) + 1, base_inverse))
        self._sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)),
            out=self._sums[1:],
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


@dataclass(frozen=True)
class Texts:
    """Byte strings packed into a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: Sequence[bytes]) -> Self:
        return cls(
            np.frombuffer(b"".join(values), dtype=np.uint8),
            sizes_to_offsets([len(value) for value in values]),
        )

    @classmethod
    def from_arrow(cls, column: pa.Array) -> Self:
        """Create a view of an Arrow binary or string column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(
            offsets, dtype=np.int64, count=len(column) + 1, offset=8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return a copy with the given ``data`` ranges removed. Ranges must be sorted, disjoint and each within one text."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        offset_shifts = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - offset_shifts)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
