"""List files recursively without opening them, and read files regardless of their names."""

from __future__ import annotations

import os
import posixpath
import shutil
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.concurrency import run_each
from marketlake.functions.object_keys import decode_uri, is_hidden
from marketlake.operators.balancing import spread
from marketlake.operators.joins import union_by_name
from marketlake.shipping import ship_library
from marketlake.sources import storage
from marketlake.sources.summaries import create_summary_df
from marketlake.sources.task_stores import ExecutorFolder, resolve_executor_folder
from marketlake.workspace import Snapshot, materialize, make_unique_path

PAGE_ENTRIES = 50_000

_COPY_BUFFER_BYTES = 2**23
_ENTRY_SCHEMA = "path STRING, is_folder BOOLEAN, size_bytes BIGINT, seconds BIGINT"
_CHECKSUM_FILE_PATTERN = r"(?s)(\A|/)\.[^/]*\.crc\z"
_UNCOMMITTED_PATH_PATTERN = r"(\A|/)(_temporary|\.spark-staging-[^/]*)/"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files under `root` with relative `path`, `size_bytes` and `modified_at` to the second.

    Includes empty and hidden files, but not Hadoop checksum files. A missing root returns no rows,
    and a root that is a file is listed by name. Executors traverse the tree, one level per job.
    Each task streams mounted folders and holds one remote folder's entries in memory at a time.
    If executors cannot access the store, the driver lists it page by page through Hadoop.
    """
    file_system, hadoop_path = storage.resolve(spark, root)
    scheme, _, path = storage.split_uri(spark, root)
    if not file_system.exists(hadoop_path):
        page_dfs = []
    elif scheme == "file" and file_system.isDirectory(hadoop_path):
        page_dfs = _list_breadth_first(spark, partial(_list_mounted_entries, path))
    elif file_system.isDirectory(hadoop_path) and (
        remote_folder := resolve_executor_folder(spark, root)
    ):
        page_dfs = _list_breadth_first(
            spark, partial(_list_remote_entries, remote_folder)
        )
    else:
        pages = batched(_stored_files(spark, root), PAGE_ENTRIES)
        page_dfs = (
            materialize(create_summary_df(spark, page, _ENTRY_SCHEMA)) for page in pages
        )
    return (
        union_by_name([create_summary_df(spark, [], _ENTRY_SCHEMA), *page_dfs])
        .filter(~F.col("is_folder") & ~F.col("path").rlike(_CHECKSUM_FILE_PATTERN))
        .select(
            "path", "size_bytes", F.timestamp_seconds("seconds").alias("modified_at")
        )
    )


def _list_mounted_entries(root: str, folders: Iterator[str]) -> Iterator[dict]:
    for folder in folders:
        with os.scandir(posixpath.join(root, folder)) as entries:
            for entry in entries:
                yield {
                    "path": posixpath.join(folder, entry.name),
                    "is_folder": entry.is_dir(),
                    "size_bytes": entry.stat().st_size,
                    "seconds": entry.stat().st_mtime_ns // 10**9,
                }


def _list_remote_entries(
    root: ExecutorFolder, folders: Iterator[str]
) -> Iterator[dict]:
    file_system = root.connect()
    for folder in folders:
        for entry in file_system.get_file_info(
            fs.FileSelector(posixpath.join(root.path, folder))
        ):
            yield {
                "path": posixpath.join(folder, entry.base_name),
                "is_folder": entry.type == fs.FileType.Directory,
                "size_bytes": entry.size or 0,
                "seconds": (entry.mtime_ns or 0) // 10**9,
            }


def _list_breadth_first(
    spark: SparkSession, entries: Callable[[Iterator[str]], Iterator[dict]]
) -> Iterator[DataFrame]:
    def list_folders(batches):
        folders = (folder for batch in batches for folder in batch["path"].to_pylist())
        for page in batched(entries(folders), PAGE_ENTRIES):
            yield pa.RecordBatch.from_pylist(list(page))

    ship_library(spark)
    folders_df = create_summary_df(spark, [("",)], "path STRING")
    folder_count = 1
    while folder_count:
        num_partitions = min(folder_count, spark.sparkContext.defaultParallelism)
        entries_df = folders_df.repartition(num_partitions).mapInArrow(
            list_folders, _ENTRY_SCHEMA
        )
        level = Snapshot(entries_df, folders=F.count_if("is_folder"))
        yield level.rows
        folders_df = level.rows.filter("is_folder").select("path")
        folder_count = level.metrics["folders"]


def _stored_files(spark: SparkSession, root: str) -> Iterator[tuple]:
    file_system, hadoop_path = storage.resolve(spark, root)
    base_path = _get_base_path(spark, root)
    statuses = file_system.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        path = status.getPath().toUri().getPath().removeprefix(base_path)
        yield path, False, status.getLen(), status.getModificationTime() // 1000


def _get_base_path(spark: SparkSession, root: str) -> str:
    """Return the absolute path prefix shared by the files at `root`."""
    file_system, hadoop_path = storage.resolve(spark, root)
    path = storage.split_uri(spark, root)[2]
    return (
        posixpath.dirname(path) if file_system.isFile(hadoop_path) else path
    ).rstrip("/") + "/"


class FileSet:
    """The files at `root` whose names end in `suffix`, excluding uncommitted writes.

    Spark's readers silently skip names that start with `_` or `.`, and fail on names with a colon.
    Only those files are first copied to the shared folder under escaped names that Spark accepts.

    Attributes:
        listing: The file listing, in the format returned by `list_files`.
        largest: The size of the largest file in bytes.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        self._spark = spark
        self._root = root
        self._suffix = suffix
        path, size = F.col("path"), F.col("size_bytes")
        needs_copy = _is_unreadable(path) & (size > 0)
        snapshot = Snapshot(
            list_files(spark, root).filter(
                path.endswith(suffix) & ~path.rlike(_UNCOMMITTED_PATH_PATTERN)
            ),
            largest=F.max(size),
            readable=F.count_if(~_is_unreadable(path)),
            unreadable=F.count_if(needs_copy),
        )
        self.listing = snapshot.rows
        self.largest = snapshot.metrics["largest"] or 0
        self._has_readable = snapshot.metrics["readable"] > 0
        self._copies = None
        if snapshot.metrics["unreadable"]:
            self._copies = _copy_with_escaped_names(
                snapshot.rows.filter(needs_copy), root
            )

    def scans(
        self, file_format: str, **options: object
    ) -> list[tuple[DataFrame, Column]]:
        """Return (scan, relative path column) pairs that cover all non-empty files."""
        reader = self._spark.read.format(file_format).options(
            recursiveFileLookup=True, **options
        )
        reader = reader.option("pathGlobFilter", f"*{self._suffix}")
        scans = []
        if self._has_readable:
            path = self._path_under(self._root)
            scans.append((reader.load(self._root).filter(~_is_unreadable(path)), path))
        if self._copies:
            encoded_path = F.regexp_replace(
                self._path_under(self._copies), r"(\A|/)x", "$1"
            )
            scans.append((reader.load(self._copies), decode_uri(encoded_path)))
        return scans

    def read(self, max_bytes: int = 2**31) -> DataFrame:
        """Read the `path`, `size_bytes` and UTF-8 `content` of each file of at most `max_bytes`."""
        size = F.col("_metadata.file_size")
        empty_files_df = self.listing.filter(F.col("size_bytes") == 0)
        files_df = empty_files_df.select(
            "path", "size_bytes", F.lit("").alias("content")
        )
        for scan_df, path in self.scans("binaryFile"):
            small_files_df = scan_df.filter(size <= max_bytes)
            files_df = files_df.union(
                small_files_df.select(path, size, F.col("content").cast("string"))
            )
        return files_df

    def _path_under(self, root: str) -> Column:
        absolute_path = decode_uri(
            F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
        )
        return F.substr(
            absolute_path, F.lit(len(_get_base_path(self._spark, root)) + 1)
        )


def _is_unreadable(path: Column) -> Column:
    return is_hidden(path) | path.contains(":")


def _escape_path(path: str) -> str:
    return "/".join(f"x{quote(segment)}" for segment in path.split("/"))


def _copy_with_escaped_names(files: DataFrame, root: str) -> str:
    """Copy files from `root` to a new folder and return its path. Task retries repeat the copy."""
    spark = files.sparkSession
    staging_path = make_unique_path(spark, "copies")
    base_path = _get_base_path(spark, root)
    (source_fs, _), (target_fs, target_root) = storage.resolve(
        spark, root
    ), storage.resolve(spark, staging_path)
    target_fs.mkdirs(target_root)
    target_fs.deleteOnExit(target_root)
    base_uri = source_fs.makeQualified(
        spark._jvm.org.apache.hadoop.fs.Path(base_path)
    ).toString()
    source_folder = resolve_executor_folder(spark, base_uri)
    target_folder = resolve_executor_folder(spark, staging_path)

    def copy_on_executor(batches):
        reader = source_folder.connect()
        writer = target_folder.connect()
        for batch in batches:
            for path in batch["path"].to_pylist():
                source_path = posixpath.join(source_folder.path, path)
                target_path = posixpath.join(target_folder.path, _escape_path(path))
                writer.create_dir(posixpath.dirname(target_path))
                with (
                    reader.open_input_stream(
                        source_path, compression=None
                    ) as input_stream,
                    writer.open_output_stream(
                        target_path, compression=None
                    ) as output_stream,
                ):
                    shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
            yield batch

    def copy_on_driver(path: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop.fs
        copy_args = (
            source_fs,
            hadoop.Path(base_path + path),
            target_fs,
            hadoop.Path(target_root, _escape_path(path)),
        )
        hadoop.FileUtil.copy(*copy_args, False, spark._jsc.hadoopConfiguration())

    if source_folder and target_folder:
        copied_df = spread(files.select("path")).mapInArrow(
            copy_on_executor, "path STRING"
        )
        copied_df.write.format("noop").mode("overwrite").save()
    else:
        for page in batched(
            (row.path for row in files.toLocalIterator()), PAGE_ENTRIES
        ):
            run_each(spark, copy_on_driver, page)
    return staging_path
