"""Helpers for Hadoop file system operations and plain Parquet outputs."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SINGLE_PARTITION_MAX_BYTES = 256 * 2**10
_METADATA_FILE = "entry.json"


class Folder:
    """A directory on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def full_path(self) -> str:
        """The fully qualified path, which resolves to the same location for the catalog and for readers."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory ``name`` exists."""
        return self._files.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the total size of ``name`` in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a unique subdirectory path and delete it when the context exits."""
        name = f"{prefix}-{uuid4().hex}"
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def read_note(self, name: str) -> str:
        """Read a metadata entry written by :meth:`create_note`."""
        stream = self._files.open(self._child(f"{name}/{_METADATA_FILE}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_note(self, name: str, content: str) -> None:
        """Atomically create a small metadata entry, raising ``FileExistsError`` if ``name`` already exists.

        The content is written to a temporary directory, which is then renamed. Unlike a file rename, a directory rename
        never overwrites its target, so exactly one of two concurrent writers reads back its own content.
        """
        temp_dir = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._child(f"{temp_dir}/{_METADATA_FILE}"), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            self._child(temp_dir), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")
        if self.read_note(name) != content:
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def persist_table(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def coalesce_if_small(df: DataFrame, path: str) -> DataFrame:
    """Coalesce ``df`` to one partition if its data at ``path`` is small, so that aggregations avoid a shuffle."""
    parent, _, name = path.rpartition("/")
    return (
        df.coalesce(1)
        if Folder(df.sparkSession, parent).size_of(name) <= SINGLE_PARTITION_MAX_BYTES
        else df
    )
