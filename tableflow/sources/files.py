"""Opening single files on executors, on any file system that pyarrow knows."""

from __future__ import annotations

READ_CHUNK = 8 << 20


def file_system(path: str):
    """The file system of a plain path or URI as Spark names it, and the path on it."""
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(path)


def open_input(path: str):
    """Open a file named by a Spark listing path (``file:`` URIs included) for reading."""
    fs, p = file_system(path)
    return fs.open_input_file(p)
