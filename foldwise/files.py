"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import hashlib
import posixpath
import re

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def sibling_path(path: str, name: str) -> str:
    """Return the path to `name` in the same parent directory as `path`."""
    return posixpath.join(posixpath.dirname(path.rstrip("/")), name)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, modification time and size of a file or directory to identify its current state."""
    fs, hadoop_path = _locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    metadata = (
        status.getPath().toString(),
        status.getModificationTime(),
        total_bytes(spark, path),
    )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:32]


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    fs, hadoop_path = _locate(spark, f"{glob_escape(directory)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def find_completed(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the matching subdirectories that contain a `_SUCCESS` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in find(spark, directory, f"{pattern}/_SUCCESS")
    ]


def write_new(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file and return its fully qualified URI. Fails if the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()
