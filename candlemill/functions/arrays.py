"""Conversions between Arrow columns and NumPy matrices for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Maximum rows per matrix, which bounds task memory regardless of the session's Arrow batch size.
CHUNK_ROWS = 1024


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``batches`` in chunks of at most ``CHUNK_ROWS`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            yield batch.slice(start, CHUNK_ROWS)


def to_padded_matrix(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one row per list, and a mask of the non-padding entries."""
    lengths = lists.value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    values = lists.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix, mask


def align_to_axis(
    labels: pa.ListArray, values: pa.ListArray, axis: np.ndarray, fill_value: float
) -> np.ndarray:
    """Build a dense matrix with one row per list and one column per label in the sorted ``axis``."""
    matrix = np.full((len(labels), len(axis)), fill_value)
    row_indices = np.repeat(np.arange(len(labels)), labels.value_lengths().to_numpy())
    matrix[row_indices, np.searchsorted(axis, labels.flatten().to_numpy())] = (
        values.flatten().to_numpy()
    )
    return matrix


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize each row to a binary value, which Spark transfers much faster than an array of doubles."""
    return pa.array(
        [row.tobytes() for row in np.asarray(matrix, np.float64)], pa.binary()
    )


def unpack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize the output of ``pack_vectors`` back into a matrix."""
    return np.frombuffer(b"".join(vector.as_buffer() for vector in vectors)).reshape(
        len(vectors), -1
    )


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of complete groups with each row's ascending group id. The input must be sorted by ``keys``."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if last_group_start := int(
            np.searchsorted(group_ids := _assign_group_ids(batch, keys), group_ids[-1])
        ):
            table = pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
            yield table, _assign_group_ids(table, keys)
        elif buffered and not buffered[-1][:1].select(keys).equals(
            batch[:1].select(keys)
        ):
            table = pa.Table.from_batches(buffered)
            buffered = []
            yield table, _assign_group_ids(table, keys)
        buffered.append(batch[last_group_start:])
    if buffered:
        yield (table := pa.Table.from_batches(buffered)), _assign_group_ids(table, keys)


def _assign_group_ids(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    columns = (table[key].to_numpy(zero_copy_only=False) for key in keys)
    return np.append(
        0,
        np.cumsum(
            np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
        ),
    )
