"""Helpers for resizing Arrow record batches and converting between Arrow and NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Per-word arrays use many times the memory of the source text, so process text in small chunks.
TEXT_CHUNK_BYTES = 2**19


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    limit: int = TEXT_CHUNK_BYTES,
    column: str = "text",
) -> Batches:
    """Split batches at row boundaries into chunks with about `limit` bytes in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(sizes, limit):
            yield batch.slice(start, end - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) ranges whose total size exceeds `limit` by at most their last item."""
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(group_offsets(start_offsets // limit).tolist())


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by `key` so that no group spans multiple batches."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key]
        last_group_start = keys.index(keys[-1]).as_py()
        if last_group_start or (buffered and buffered[0][key][0] != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of the values between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return values and offsets of a null-free binary or string array; see `to_binary_array`."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
