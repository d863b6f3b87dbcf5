"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Input bytes processed per chunk, which bounds task memory regardless of the session's Arrow batch size.
CHUNK_BYTES = 1 << 20


def iter_chunk_slices(
    sizes: np.ndarray, max_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each binary value. Values must not be null."""
    return pc.binary_length(values).to_numpy()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous items with the given ``sizes``, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment delimited by ``offsets``."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the segments of ``data`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    values: pa.LargeBinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of ``values``, reversing ``to_binary_array``. The array must not be sliced."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = (
        np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(data_buffer, dtype, offsets[-1]), offsets


def downcast_large_types(table: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
    """Downcast large string and binary columns, which ``applyInArrow`` may pass as input but rejects as output."""
    type_map = {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}
    return table.cast(
        pa.schema(
            [
                field.with_type(type_map.get(field.type, field.type))
                for field in table.schema
            ]
        )
    )


def deduplicate_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the data and offsets of the distinct segments, and each input segment's index into them."""
    encoded = to_binary_array(data, offsets).dictionary_encode()
    return (
        *from_binary_array(encoded.dictionary, data.dtype),
        encoded.indices.to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
