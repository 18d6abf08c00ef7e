"""Helpers for accessing files in shared storage from Python tasks."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return LocalFileSystem(), os.path.abspath(path)
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing without compression, creating its parent directory if needed."""
    fs, fs_path = resolve_filesystem(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    return fs.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def memory_map_file(path: str) -> pa.NativeFile:
    """Memory-map a file if it is on a mounted filesystem; otherwise open it for range reads."""
    fs, fs_path = resolve_filesystem(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(fs_path)
    )


def read_array_slice(
    file: pa.NativeFile, dtype: str, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Read a slice of a flat numeric array file. Memory-mapped files yield a zero-copy view."""
    itemsize = np.dtype(dtype).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(
        file.read_buffer(
            (file.size() if end is None else end * itemsize) - start * itemsize
        ),
        dtype,
    )
