"""File helpers built on the Hadoop FileSystem API, so any URI Spark can read works as a root."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def join_path(root: str, *segments: str) -> str:
    """Join path segments. `os.path` and `pathlib` would corrupt `scheme://` roots."""
    return "/".join([str(root).rstrip("/"), *segments])


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob `pattern`. Intended for a small number of matches."""
    file_system, hadoop_path = resolve(spark, pattern)
    return [
        entry.getPath().toString()
        for entry in file_system.globStatus(hadoop_path) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute URI, using the default file system if it has no scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def split_uri(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Return the scheme, authority and unescaped absolute path of the fully qualified `path`."""
    file_system, hadoop_path = resolve(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def get_data_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a table's folder, excluding top-level marker files."""
    file_system, hadoop_path = resolve(spark, folder)
    markers = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter("_*")
    )
    total_bytes = file_system.getContentSummary(hadoop_path).getLength()
    return total_bytes - sum(marker.getLen() for marker in markers if marker.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(
            spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
        ).decode()


def write_state_file(spark: SparkSession, path: str, state: Mapping[str, Any]) -> None:
    """Write a small JSON file that records the progress of a job."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(state).encode())


def read_state_file(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the state saved by `write_state_file`, or `None` if it is missing or incomplete."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_text(spark, path))
    except ValueError:
        return None


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder. Use `list_files` for trees of data files."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )
