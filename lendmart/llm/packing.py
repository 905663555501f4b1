"""Encode lists of numbers as binary values, which Spark transfers far more cheaply than arrays or rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def encode_fixed_width(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode the values between each pair of consecutive bounds as raw bytes. Decode with `np.frombuffer`."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode the non-negative values between each pair of consecutive bounds as LEB128 varints (7 bits per byte)."""
    byte_counts = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << bits
    offsets = np.concatenate([[0], np.cumsum(byte_counts, dtype=np.int64)])
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return encode_fixed_width(data, offsets[bounds])


def decode_varints(column: pa.Array) -> np.ndarray:
    """Decode a column produced by `encode_varints` into one flat array, in row order."""
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending_indices = np.arange(len(positions))
    while len(positions):
        # For the first value, index -1 wraps around to the last byte, whose continuation bit is never set.
        has_more = data[positions - 1] > 127
        positions = positions[has_more] - 1
        pending_indices = pending_indices[has_more]
        values[pending_indices] = values[pending_indices] << 7 | data[positions] & 127
    return values
