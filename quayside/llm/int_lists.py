"""Encode lists of 64-bit integers as compressed binary values, one column at a time.

A column is represented by a flat array and the ``bounds`` (offsets) of its lists. Each list is
split into byte planes before compression, so unused high bytes compress away. All arithmetic is
vectorized over the flat array, which keeps columns with many short lists cheap. Use ``records`` for
lists of fixed-width numeric records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from quayside.llm.arrays import lengths_to_offsets

_BYTES_PER_VALUE = 8
# At or above this mean list length, transposing each list separately is faster.
_LONG_LIST_THRESHOLD = 128


def compress_each(values: Iterable[bytes]) -> list[bytes]:
    return list(map(zstandard.ZstdCompressor(level=1).compress, values))


def decompress_each(column: pa.ChunkedArray) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_numpy()))


def pack(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Encode each list as one compressed binary value."""
    value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, _BYTES_PER_VALUE)
    if len(values) >= _LONG_LIST_THRESHOLD * len(bounds):
        return compress_each(
            value_bytes[start:stop].T.copy().tobytes()
            for start, stop in pairwise(bounds)
        )
    planes = np.empty(value_bytes.size, np.uint8)
    for plane, indices in enumerate(_byte_plane_indices(bounds)):
        planes[indices] = value_bytes[:, plane]
    data = planes.tobytes()
    return compress_each(
        data[start:stop]
        for start, stop in pairwise((bounds * _BYTES_PER_VALUE).tolist())
    )


def unpack(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the original values and bounds."""
    buffers = decompress_each(column)
    bounds = lengths_to_offsets(list(map(len, buffers))) // _BYTES_PER_VALUE
    value_bytes = np.empty((bounds[-1], _BYTES_PER_VALUE), np.uint8)
    if bounds[-1] >= _LONG_LIST_THRESHOLD * len(bounds):
        planes = np.hstack(
            [
                np.frombuffer(data, np.uint8).reshape(_BYTES_PER_VALUE, -1)
                for data in buffers
            ]
        )
    else:
        planes = map(
            np.frombuffer(b"".join(buffers), np.uint8).take, _byte_plane_indices(bounds)
        )
    for index, plane in enumerate(planes):
        value_bytes[:, index] = plane
    return value_bytes.view("<i8").ravel(), bounds


def pack_sorted(keys: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Delta-encode and ``pack`` lists of ascending unsigned keys."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    starts = bounds[bounds < len(keys)]
    deltas[starts] = keys[starts]
    return pack(deltas, bounds)


def unpack_sorted(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_sorted`` into the original keys and bounds."""
    deltas, bounds = unpack(column)
    # Overflow is safe: the prefix sums and the subtraction of earlier lists both wrap at 64 bits.
    prefix_sums = np.zeros(len(deltas) + 1, np.uint64)
    np.cumsum(deltas.view(np.uint64), out=prefix_sums[1:])
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


@dataclass(frozen=True)
class ListCodec:
    """A pair of functions that encode a list column as binary values and decode it again."""

    pack: Callable[[np.ndarray, np.ndarray], list[bytes]]
    unpack: Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]


INTEGER_CODEC = ListCodec(pack, unpack)


def records(dtype: type[np.number], width: int) -> ListCodec:
    """Build a codec for lists of records, each with ``width`` values of type ``dtype``."""
    record_dtype = np.dtype((dtype, (width,)))

    def pack_records(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        rows = values.astype(dtype, copy=False)
        return compress_each(
            rows[start:stop].tobytes() for start, stop in pairwise(bounds)
        )

    def unpack_records(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        buffers = decompress_each(column)
        bounds = lengths_to_offsets(list(map(len, buffers))) // record_dtype.itemsize
        return np.frombuffer(b"".join(buffers), record_dtype), bounds

    return ListCodec(pack_records, unpack_records)


def _byte_plane_indices(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the buffer index of every value for each byte plane, least significant byte first."""
    sizes = np.diff(bounds)
    indices = np.arange(bounds[-1]) + np.repeat(
        bounds[:-1] * (_BYTES_PER_VALUE - 1), sizes
    )
    strides = np.repeat(sizes, sizes)
    for _ in range(_BYTES_PER_VALUE):
        yield indices
        indices += strides
