"""File utilities for any Hadoop-compatible file system."""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _HadoopLocation:
    system: object
    path: object


def _locate(spark: SparkSession, path: str) -> _HadoopLocation:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return _HadoopLocation(
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    location = _locate(spark, path)
    return location.system.exists(location.path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    location = _locate(spark, pattern)
    matches = location.system.globStatus(location.path) or []
    return sorted(status.getPath().toString() for status in matches)


def resolve_readable_paths(spark: SparkSession, *patterns: str) -> list[str]:
    """Expand ``patterns`` to escaped paths, since Spark readers fail on a glob with no matches."""
    return [escape_glob(path) for pattern in patterns for path in glob(spark, pattern)]


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    return [path.rsplit("/", 1)[1] for path in glob(spark, f"{escape_glob(folder)}/*")]


def fingerprint(spark: SparkSession, *patterns: str) -> str:
    """Hash the paths, sizes and modification times of all files under ``patterns``."""
    paths = resolve_readable_paths(spark, *patterns)
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    (hash_row,) = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).collect()
    return digest(hash_row[0])


def digest(*values: object) -> str:
    """Return a short hash for use in directory names. ``values`` must have a stable ``repr``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    location = _locate(spark, folder)
    return location.system.getContentSummary(location.path).getLength()


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    location = _locate(spark, path)
    location.system.mkdirs(location.path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist yet."""
    src = _locate(spark, source)
    dst = _locate(spark, target)
    if dst.system.exists(dst.path):
        raise FileExistsError(target)
    dst.system.mkdirs(dst.path.getParent())
    if not src.system.rename(src.path, dst.path):
        raise OSError(f"Could not move {source} to {target}.")


def remove_dir_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a scratch directory created by this application for deletion on exit."""
    location = _locate(spark, own_folder)
    location.system.deleteOnExit(location.path)


def remove_dir(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    location = _locate(spark, own_folder)
    location.system.delete(location.path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    location = _locate(spark, path)
    stream = location.system.create(location.path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    location = _locate(spark, path)
    stream = location.system.open(location.path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
