"""File operations missing from the DataFrame API, for any Hadoop-compatible filesystem."""

from collections.abc import Callable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match `pattern`."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches `pattern`."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, src_path = _resolve(spark, path)
    _, dst_path = _resolve(spark, new_path)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise FileExistsError(new_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. The file must not already exist."""
    temp_path = f"{path}.{uuid4().hex[:12]}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(content))
    rename(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def create_temp_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], bool]]:
    """Create a unique directory in `parent` and return its path and a cleanup function."""
    path = _make_unique_folder(spark, parent, prefix)
    fs, hadoop_path = _resolve(spark, path)
    return path, lambda: fs.delete(hadoop_path, True)


def _make_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    make_folder(spark, path)
    return path


def create_app_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique directory in `parent` that is deleted when the application exits."""
    path = _make_unique_folder(spark, parent, prefix)
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path
