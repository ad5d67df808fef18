"""Audits of each lake's zones, based on an object listing.

The listing is the `lake_objects` table, such as an object store inventory covering many buckets.
`list_lake_layer` builds one for a single lake from the file system.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import to_kilobytes, zero_if_null
from marketlake.functions.object_keys import folder_at, is_data_file
from marketlake.functions.times import minute_label, truncate_to_minute
from marketlake.operators.joins import union_by_name
from marketlake.sources import storage
from marketlake.sources.listing import list_files
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import RAW_ZONES
from marketlake.tables import Marketplace, Source

log = logging.getLogger(__name__)


class EmptyZonesError(RuntimeError):
    """Raised when one or more raw zones contain no data files."""


def _is_data_object() -> Column:
    return is_data_file("object_key", "size_bytes")


def list_lake_layer(spark: SparkSession, lake_root: str, layer: str) -> Source:
    """List the objects in one lake layer, such as `raw`, as a source for these audits."""
    files_df = list_files(spark, storage.join_path(lake_root, layer))
    # Add a directory marker so that a lake with no files still appears in the listing.
    marker_df = create_summary_df(spark, [("", 0)], "path STRING, size_bytes BIGINT")
    objects_df = union_by_name([files_df, marker_df]).select(
        F.lit(lake_root.rstrip("/")).alias("bucket_name"),
        F.concat(F.lit(f"{layer}/"), "path").alias("object_key"),
        "size_bytes",
        F.col("modified_at").alias("last_modified"),
    )
    return {"lake_objects": objects_df}


def verify_raw_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the file count, size and status of each raw zone in each lake.

    The status is `empty` with no objects, `no_data` with only non-data objects, and otherwise `ok`.
    """

    def aggregate_zone(zone: str) -> Column:
        in_zone = F.col("object_key").startswith(f"raw/{zone}/")
        return F.struct(
            F.lit(zone).alias("zone"),
            F.count_if(in_zone).alias("files"),
            (zero_if_null(F.sum(F.when(in_zone, F.col("size_bytes")))) / 1024).alias(
                "size_kb"
            ),
            F.count_if(in_zone & _is_data_object()).alias("data_files"),
        )

    status = (
        F.when(F.col("files") == 0, "empty")
        .when(F.col("data_files") == 0, "no_data")
        .otherwise("ok")
    )
    return (
        Marketplace(spark, source)["lake_objects"]
        .groupBy("bucket_name")
        .agg(F.array(*map(aggregate_zone, RAW_ZONES)).alias("zones"))
        .select("bucket_name", F.inline("zones"))
        .withColumn("status", status)
    )


def zone_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data file count and total size per raw zone, aggregated across all lakes."""
    zones_df = create_summary_df(spark, [(zone,) for zone in RAW_ZONES], "zone STRING")
    totals_df = (
        _get_raw_data_files(spark, source)
        .groupBy(F.col("source").alias("zone"))
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    )
    return zones_df.join(totals_df, "zone", "left").select(
        "zone",
        zero_if_null("files").alias("files"),
        (zero_if_null("size_bytes") / 1024).alias("size_kb"),
    )


def empty_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw zones with no data files. Any such zone fails its lake's pipeline run."""
    zones_df = verify_raw_zones(spark, source)
    return zones_df.filter(F.col("status") != "ok").select(
        "bucket_name", "zone", "status"
    )


def require_raw_zones(spark: SparkSession, listing: Source) -> DataFrame:
    """Run `verify_raw_zones`; if any zone is not `ok`, log it and raise `EmptyZonesError`."""
    n_failures = 0
    for lake, zone, status in empty_zones(spark, listing).toLocalIterator():
        log.error("Raw zone %s of %s is not ok: %s", zone, lake, status)
        n_failures += 1
    if n_failures:
        raise EmptyZonesError(f"Raw zones without data: {n_failures}")
    return verify_raw_zones(spark, listing)


def _get_raw_data_files(spark: SparkSession, source: Source) -> DataFrame:
    return (
        Marketplace(spark, source)["lake_objects"]
        .filter(F.col("object_key").startswith("raw/") & _is_data_object())
        .withColumns(
            {"source": folder_at("object_key", 1), "file": folder_at("object_key", 2)}
        )
        .filter(F.col("source").isin(*RAW_ZONES))
    )


def ingest_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the path, data file count, size and last modified time per lake and raw dataset."""
    return (
        _get_raw_data_files(spark, source)
        .filter(F.col("file") != "")
        .groupBy("bucket_name", "source", "file")
        .agg(
            F.concat_ws("/", "bucket_name", F.lit("raw"), "source", "file").alias(
                "path"
            ),
            F.count("*").alias("files"),
            to_kilobytes(F.sum("size_bytes")).alias("size_kb"),
            F.max("last_modified").alias("landed_at"),
        )
    )


def zone_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Report when the refined zone of each lake was last updated.

    `first_listed` is the modification time of the first object in key order, which is all that a
    single-object list request would return. `last_updated` is that of the latest data file.
    """
    is_refined = (
        F.col("object_key").startswith("refined/") & F.col("last_modified").isNotNull()
    )
    first_listed = F.min_by("last_modified", F.when(is_refined, F.col("object_key")))
    last_updated = F.max(F.when(is_refined & _is_data_object(), F.col("last_modified")))
    return (
        Marketplace(spark, source)["lake_objects"]
        .groupBy("bucket_name")
        .agg(
            F.coalesce(minute_label(first_listed), F.lit("N/A")).alias("first_listed"),
            truncate_to_minute(last_updated).alias("last_updated"),
        )
    )
