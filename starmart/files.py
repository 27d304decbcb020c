"""Files in a shared folder, read and written by tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path there."""
    if folder.startswith("/"):
        return fs.LocalFileSystem(use_mmap=True), folder
    found, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(found, fs.LocalFileSystem) else found), path


def read_batches(folder: str, rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """The rows of the Parquet files in ``folder``, in order of their names; none if there is no such folder."""
    files, path = open_folder(folder)
    found = files.get_file_info(fs.FileSelector(path, allow_not_found=True))
    for name in sorted(f.path for f in found if f.path.endswith(".parquet")):
        with files.open_input_file(name) as source:
            yield from pq.ParquetFile(source).iter_batches(rows)
