"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a folder's sorted entry names, a file's own name, or nothing for a missing path."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def count_names(spark: SparkSession, path: str) -> int:
    """Count the entries that ``list_names`` would return, without fetching each name."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return (
        len(filesystem.listStatus(hadoop_path)) if filesystem.exists(hadoop_path) else 0
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first file name found at or below the path, skipping hidden and marker files."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    files = filesystem.listFiles(hadoop_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It can't be partially written, so it can commit a write."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    filesystem.create(hadoop_path, False).close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    filesystem, temp_path = _resolve_filesystem(spark, f"{path}.{uuid4().hex}")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not filesystem.rename(temp_path, _resolve_filesystem(spark, path)[1]):
        raise OSError(f"could not create {path}")


class TemporaryFolder:
    """A new, uniquely named folder in ``parent``, deleted on ``discard`` or application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/reeltide-{uuid4().hex}"
        self._filesystem, self._created = _resolve_filesystem(spark, self.path)
        self._filesystem.mkdirs(self._created)
        self._filesystem.deleteOnExit(self._created)

    def discard(self) -> None:
        """Delete only the folder that this object created."""
        self._filesystem.delete(self._created, True)
        self._filesystem.cancelDeleteOnExit(self._created)


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
