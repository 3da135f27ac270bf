"""Directory operations on any Spark-supported file system (HDFS, object stores, local disk)."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or `[]` if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per path.
    jvm = spark._jvm
    statuses = file_system.listStatus(hadoop_path)
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(
        f",{joined_paths[1:-1]}".split(f",{qualify_path(spark, directory)}/")[1:]
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {directory}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    file_system, source_path = _get_fs_and_path(spark, source)
    if not file_system.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


class TemporaryFolder:
    """A uniquely named directory that is deleted on application exit unless removed earlier.

    This is the only kind of directory that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/handmill-scratch-{uuid.uuid4().hex}"
        make_folder(spark, self.path)
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
