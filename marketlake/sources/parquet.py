"""Read and write the Parquet tables of the trusted and refined zones."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.functions.text import quoted
from marketlake.sources import storage

# The folder where a streaming file sink logs its committed files.
STREAM_LOG = "_spark_metadata"

# The Parquet footer metadata key under which Spark stores the schema.
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"
_SCHEMA_CONVERTER = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
)


def _find_schema_file(spark: SparkSession, path: str):
    """Return the `FileStatus` of a file whose schema represents the whole table, or `None`."""
    file_system, hadoop_path = storage.resolve(spark, path)
    if (
        spark.conf.get("spark.sql.parquet.mergeSchema") == "true"
        or not file_system.exists(hadoop_path)
        or storage.exists(spark, storage.join_path(path, STREAM_LOG))
    ):
        return None
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        if not entry.getPath().getName().startswith(("_", ".")):
            return entry if entry.isFile() and entry.getLen() else None
    return None


def _read_footer_schema(spark: SparkSession, file_status) -> StructType:
    """Read the schema from a Parquet footer on the driver, avoiding a schema inference job."""
    jvm_class = partial(getattr, spark._jvm)
    skip_row_groups = jvm_class(
        "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    reader = jvm_class("org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), file_status, skip_row_groups
    ).getFileMetaData()
    schema_json = footer.getKeyValueMetaData().get(_SPARK_SCHEMA_KEY)
    if schema_json is None:
        converter = jvm_class(_SCHEMA_CONVERTER)(
            spark._jsparkSession.sessionState().conf()
        )
        schema_json = converter.convert(footer.getSchema()).json()
    return StructType.fromJson(json.loads(schema_json))


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. Pass `schema` to set the type and position of a partition column."""
    if schema is None:
        schema_file = _find_schema_file(spark, path)
        return (
            spark.read.schema(_read_footer_schema(spark, schema_file))
            if schema_file
            else spark.read
        ).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `rows` as Snappy Parquet, and return the written table.

    With `partition_by`, the table is partitioned by that column. Rebalancing writes a small
    partition as one file and splits a large one across several tasks.
    """
    if partition_by is None:
        writer = rows.write
    else:
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", compression="snappy"
    )
    return read_table(rows.sparkSession, path, rows.schema)
