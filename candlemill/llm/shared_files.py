"""File I/O for tasks, in a directory shared by all executors.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits the rows of one attempt
per task, and readers only open files listed in committed rows. Files from failed or losing speculative attempts are
therefore never read, and there is no need for renames, which object stores do not support.
"""

import posixpath
import uuid
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from candlemill.llm.arrays import CHUNK_BYTES, sizes_to_offsets

# Ranges at most this many bytes apart are coalesced into a single read.
_MAX_READ_GAP_BYTES = 16 << 10


def unique_file_name(stem: str, suffix: str) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{stem}-{uuid.uuid4().hex[:16]}{suffix}"


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def read_ranges(
    file: pa.NativeFile, starts: np.ndarray, sizes: np.ndarray
) -> bytearray:
    """Read and concatenate byte ranges. Nearby ranges are coalesced, and an isolated range reads no extra bytes."""
    output_offsets = sizes_to_offsets(sizes)
    content = bytearray(output_offsets[-1])
    order = np.argsort(starts, kind="stable")
    sorted_starts = starts[order]
    needs_new_read = (
        sorted_starts[1:] - (sorted_starts + sizes[order])[:-1] > _MAX_READ_GAP_BYTES
    ) | (np.diff(sorted_starts // CHUNK_BYTES) > 0)
    for group in (
        np.split(order, np.flatnonzero(needs_new_read) + 1) if len(order) else ()
    ):
        read_start = int(starts[group[0]])
        read_size = int((starts[group] + sizes[group]).max()) - read_start
        block = file.read_at(read_size, read_start)
        if len(block) < read_size:
            raise EOFError(f"The file ends before byte {read_start + read_size}.")
        copy_ranges = zip(
            (starts[group] - read_start).tolist(),
            output_offsets[group].tolist(),
            sizes[group].tolist(),
        )
        for source, target, size in copy_ranges:
            content[target : target + size] = block[source : source + size]
    return content


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), posixpath.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
