"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last may be smaller but is never empty."""
    pending, n_pending_rows = [], 0
    for batch in batches:
        while batch.num_rows:
            head = batch[: batch_size - n_pending_rows]
            batch = batch[batch_size - n_pending_rows :]
            pending.append(head)
            n_pending_rows += head.num_rows
            if n_pending_rows == batch_size:
                yield pa.Table.from_batches(pending)
                pending, n_pending_rows = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_vector(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric or boolean column to a NumPy array; null doubles become NaN."""
    return _combine_chunks(values).to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of numeric lists of length ``width`` to a matrix with one row per list."""
    return to_vector(_combine_chunks(lists).flatten()).reshape(len(lists), width)


def from_matrix(matrix: np.ndarray, null_mask: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, with nulls where ``null_mask`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    arrow_mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=arrow_mask)


def to_byte_matrix(blobs: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a binary column of ``width``-byte values to a byte matrix with one row per value."""
    fixed_size_array = _combine_chunks(blobs).cast(pa.binary(width))
    data = np.frombuffer(
        fixed_size_array.buffers()[1] or b"",
        np.uint8,
        len(fixed_size_array) * width,
        fixed_size_array.offset * width,
    )
    return data.reshape(len(fixed_size_array), width)


def from_byte_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    n_rows, width = matrix.shape
    fixed_size_array = pa.Array.from_buffers(
        pa.binary(width), n_rows, [None, pa.py_buffer(matrix.tobytes())]
    )
    return fixed_size_array.cast(pa.binary())


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays to bytes in NumPy's NPZ format, which contains no executable code."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def serialize_arrays_compressed(**arrays: np.ndarray) -> bytes:
    """Like :func:`serialize_arrays`, but compressed for sending to many tasks. Faster than NumPy's own compression."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, array in arrays.items():
            with archive.open(f"{name}.npy", "w", force_zip64=True) as entry:
                np.save(entry, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes) -> dict[str, np.ndarray]:
    """Deserialize the output of :func:`serialize_arrays` or :func:`serialize_arrays_compressed`."""
    with np.load(io.BytesIO(payload), allow_pickle=False) as archive:
        return dict(archive)
