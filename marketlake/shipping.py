"""Distribute the library to executors so that Python workers can import it."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from contextlib import closing
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from marketlake.sources import storage
from marketlake.workspace import make_unique_path

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed there.

    The archive is written to shared storage, so executors that start later can also fetch it.
    """
    spark_context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        # If the package is not a directory, it was submitted as an archive that Spark distributes.
        if spark_context in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = storage.qualify_path(spark, f"{make_unique_path(spark, 'code')}.zip")
        file_system, hadoop_path = storage.resolve(spark, path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(zip_buffer.getvalue())
        file_system.deleteOnExit(hadoop_path)
        spark_context.addPyFile(path)
        _shipped_contexts.add(spark_context)
