"""Small-file I/O and path listing on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import json
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.rename(hadoop_path, _locate(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def get_dir_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_json_document(
    spark: SparkSession, path: str, document: dict[str, Any], indent: int | None = 2
) -> None:
    """Write one JSON document, such as a report or a model, overwriting any existing file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(
            json.dumps(document, indent=indent, ensure_ascii=False).encode() + b"\n"
        )
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a document written by ``write_json_document``."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 2**31 - 1) -> bytes:
    """Read up to ``max_bytes`` bytes from the start of a file."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()
