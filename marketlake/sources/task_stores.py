"""Storage access for Python tasks on executors, which cannot use Hadoop's own file systems."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from marketlake.shipping import ship_library
from marketlake.sources import storage

log = logging.getLogger(__name__)

FileSystemFactory = Callable[[], fs.FileSystem]


@dataclass(frozen=True)
class ExecutorFolder:
    """A folder `path` and its file system factory, `connect`, which may contain credentials."""

    connect: FileSystemFactory = field(repr=False)
    path: str


def resolve_executor_folder(spark: SparkSession, folder: str) -> ExecutorFolder | None:
    """Resolve an existing `folder` for executors, using Hadoop's endpoint and credentials.

    Access to a remote folder is first checked from a task. If the check fails, or Arrow has no
    client for the scheme, log the reason and return `None`.
    """
    scheme, authority, path = storage.split_uri(spark, folder)
    conf = spark._jsc.hadoopConfiguration()
    ship_library(spark)
    if scheme == "file":
        return ExecutorFolder(fs.LocalFileSystem, path)
    if scheme in ("s3", "s3a"):
        remote_folder = ExecutorFolder(
            _make_s3_factory(conf, authority), authority + path.rstrip("/")
        )
    elif scheme == "gs":
        remote_folder = ExecutorFolder(
            _make_gcs_factory(conf), authority + path.rstrip("/")
        )
    elif scheme == "hdfs":
        remote_folder = ExecutorFolder(
            _make_hdfs_factory(conf, authority, spark.sparkContext.sparkUser()), path
        )
    else:
        remote_folder = None
    access_error = (
        _get_access_error(spark, remote_folder)
        if remote_folder
        else f"they have no client for {scheme}"
    )
    if access_error:
        log.warning("Tasks cannot open %s: %s", folder, access_error)
        return None
    return remote_folder


def _get_access_error(spark: SparkSession, folder: ExecutorFolder) -> str:
    """Return the reason a task cannot access `folder`, or an empty string if it can."""

    def check_access(batches):
        for _ in batches:
            try:
                file_type = folder.connect().get_file_info(folder.path).type
                access_error = (
                    ""
                    if file_type == fs.FileType.Directory
                    else "they see no such folder"
                )
            except (OSError, pa.ArrowException) as error:
                access_error = repr(error)
            yield pa.record_batch({"problem": [access_error]})

    return (
        spark.range(0, 1, 1, 1)
        .mapInArrow(check_access, "problem STRING")
        .collect()[0]
        .problem
    )


def _make_s3_factory(conf, bucket: str) -> FileSystemFactory:
    def get_setting(name: str) -> str | None:
        values = map(
            conf.getPassword, (f"fs.s3a.bucket.{bucket}.{name}", f"fs.s3a.{name}")
        )
        return next(("".join(value) for value in values if value), None)

    return partial(
        fs.S3FileSystem,
        access_key=get_setting("access.key"),
        secret_key=get_setting("secret.key"),
        session_token=get_setting("session.token"),
        region=get_setting("endpoint.region"),
        endpoint_override=get_setting("endpoint"),
        scheme="http" if get_setting("connection.ssl.enabled") == "false" else "https",
    )


def _make_gcs_factory(conf) -> FileSystemFactory:
    endpoint = urlsplit(
        conf.get("fs.gs.storage.root.url", "https://storage.googleapis.com")
    )
    key_file = conf.get("fs.gs.auth.service.account.json.keyfile") or conf.get(
        "google.cloud.auth.service.account.json.keyfile"
    )

    def connect() -> fs.FileSystem:
        # Arrow only accepts a key file through an environment variable.
        if key_file:
            os.environ["GOOGLE_APPLICATION_CREDENTIALS"] = key_file
        return fs.GcsFileSystem(
            scheme=endpoint.scheme, endpoint_override=endpoint.netloc
        )

    return connect


def _make_hdfs_factory(conf, authority: str, user: str) -> FileSystemFactory:
    options = {
        f"dfs.{key}": value for key, value in conf.getPropsWithPrefix("dfs.").items()
    }
    host = f"hdfs://{authority}" if authority else "default"
    return partial(fs.HadoopFileSystem, host, 0, user=user, extra_conf=options)
