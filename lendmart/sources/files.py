"""Helpers for paths and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob characters in the path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_paths(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """List the paths matching the glob pattern, relative to the directory. Empty if the directory doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if statuses is None:
        return []
    # Join the paths in the JVM, because fetching them one by one takes several Py4J round trips each.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    uris = re.split(r",(?=[\w+.-]+:/)", joined_paths)
    return sorted(
        "/".join(uri.split("/")[-1 - pattern.count("/") :]) for uri in uris if uri
    )


def get_path_sizes(
    spark: SparkSession, directory: str, names: Sequence[str]
) -> list[int]:
    """Return the total size in bytes of each named file or subdirectory."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return [
        fs.getContentSummary(hadoop_path.suffix(f"/{name}")).getLength()
        for name in names
    ]


def has_min_input_size(df: DataFrame, min_bytes: int) -> bool:
    """Check whether the DataFrame's input files total at least `min_bytes`, without running a Spark job."""
    resolved_paths = (
        resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    file_sizes = (
        fs.getFileStatus(hadoop_path).getLen()
        for fs, hadoop_path in resolved_paths
        if fs.exists(hadoop_path)
    )
    return any(total >= min_bytes for total in accumulate(file_sizes))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. The target must not exist yet."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the file's contents, or an empty string if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to the file, overwriting any existing contents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for the path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
