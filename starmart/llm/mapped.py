"""Arrays in files of a shared folder, mapped into memory where the folder is mounted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starmart.files import open_folder


def binary_views(column: pa.Array) -> list[pa.Buffer]:
    """The values of a binary column without nulls, none of them copied."""
    _, offsets, data = column.buffers()
    kind = np.dtype(np.int64 if pa.types.is_large_binary(column.type) else np.int32)
    bounds = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind.itemsize).tolist() if len(column) else [0]
    return [data.slice(a, b - a) for a, b in zip(bounds, bounds[1:])]


def write_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays to one Arrow file, each from a multiple of 8 bytes on, as mapped arrays need it."""
    files, path = open_folder(folder)
    files.create_dir(path)
    table = pa.table(
        {
            "name": pa.array(list(arrays)),
            "dtype": pa.array([a.dtype.str for a in arrays.values()]),
            "size": pa.array([len(a) for a in arrays.values()]),
            "data": pa.array([a.tobytes() + bytes(-a.nbytes % 8) for a in arrays.values()], pa.large_binary()),
        }
    )
    with files.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)


def read_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of a file; their pages are read when they are used."""
    files, path = open_folder(folder)
    found = pa.ipc.open_file(files.open_input_file(f"{path}/{name}")).get_batch(0)
    named = zip(*(found[c].to_pylist() for c in ("name", "dtype", "size")), binary_views(found["data"]))
    return {own: np.frombuffer(data, kind, size) for own, kind, size, data in named}
