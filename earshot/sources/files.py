"""Path operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(root: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(root).rstrip("/"), *segments])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file rather than a directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getFileStatus(jvm_path).isFile()


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any path exists, so that a job fails before its first write."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"refusing to overwrite {', '.join(existing_paths)}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.create(jvm_path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if ``target`` exists."""
    require_absent(spark, target)
    fs, jvm_path = hadoop_path(spark, source)
    if not fs.rename(jvm_path, hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging directory path under ``parent`` and delete the directory on exit."""
    staging_dir = join(parent, f"_staging-{uuid.uuid4().hex}")
    try:
        yield staging_dir
    finally:
        fs, jvm_path = hadoop_path(spark, staging_dir)
        fs.delete(jvm_path, True)


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def glob_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``root``."""
    fs, jvm_path = hadoop_path(spark, join(escape_glob(root), pattern))
    depth = pattern.count("/") + 1
    matches = [status.getPath().toString() for status in fs.globStatus(jvm_path) or []]
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)
