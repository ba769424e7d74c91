"""Binary file I/O from within Spark tasks, for mounted file systems, HDFS and object stores."""

import posixpath
import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, resolved_path = _resolve_path(path)
    return fs.open_input_file(resolved_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    fs, resolved_path = _resolve_path(path)
    fs.create_dir(posixpath.dirname(resolved_path))
    return fs.open_output_stream(resolved_path, compression=None)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Spark-style path to a PyArrow file system and a path within it."""
    if path.startswith(("/", "file:")):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
