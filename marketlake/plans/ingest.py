"""Sources to raw: land each source in its raw zone without cleaning."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.concurrency import run_each
from marketlake.functions.numbers import to_kilobytes
from marketlake.plans.run import Run
from marketlake.sources import storage
from marketlake.sources.csv_tables import read_csv_as_strings, write_csv
from marketlake.sources.geojson import read_features, write_documents
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import RAW_ZONES, SPECS, STATE_BOUNDARIES
from marketlake.tables import Marketplace, Source
from marketlake.workspace import make_unique_path

log = logging.getLogger(__name__)


def land_sources(
    spark: SparkSession,
    source: Source,
    raw_root: str,
    *,
    only: Collection[str] | None = None,
    run: Run | None = None,
) -> list[tuple[str, str]]:
    """Overwrite `{raw_root}/{zone}/{name}` per dataset, and return the (zone, name) pairs landed.

    Tables land as CSV and the state boundaries as JSON. Values from a CSV source are never cast,
    so they are preserved verbatim. Missing datasets are skipped with a warning.
    """
    marketplace, run = Marketplace(spark, source), run or Run()

    def land_dataset(dataset: tuple[str, str]) -> bool:
        zone, name = dataset
        if name == STATE_BOUNDARIES:
            df, write_fn = marketplace.boundary_files(), write_documents
            is_missing = df.isEmpty()
        else:
            is_missing = name not in marketplace
            df, write_fn = None if is_missing else marketplace.raw(name), write_csv
        if is_missing:
            log.warning(
                "Skipping %s for zone %s: the source does not have it", name, zone
            )
            return False
        path = storage.join_path(raw_root, zone, name)
        run.once(spark, path, lambda: write_fn(df, path))
        return True

    datasets = [
        (zone, name)
        for zone, names in RAW_ZONES.items()
        for name in names
        if only is None or name in only
    ]
    return [
        dataset
        for dataset, landed in zip(datasets, run_each(spark, land_dataset, datasets))
        if landed
    ]


def zone_ingest(
    spark: SparkSession, source: Source, *, lake_root: str | None = None
) -> DataFrame:
    """Land all datasets under `{lake_root}/raw`, and report their stored row counts and sizes."""
    raw_root = storage.join_path(lake_root or make_unique_path(spark, "lake"), "raw")

    def compute_dataset_stats(dataset: tuple[str, str]) -> tuple:
        zone, name = dataset
        path = storage.join_path(raw_root, zone, name)
        if name == STATE_BOUNDARIES:
            df = read_features(spark, path)
        else:
            df = read_csv_as_strings(spark, path, SPECS[name])
        return zone, name, path, df.count(), storage.get_data_size_bytes(spark, path)

    summary_df = create_summary_df(
        spark,
        run_each(spark, compute_dataset_stats, land_sources(spark, source, raw_root)),
        "source STRING, file STRING, path STRING, row_count BIGINT, size_bytes BIGINT",
    )
    return summary_df.withColumn("size_kb", to_kilobytes(F.col("size_bytes"))).drop(
        "size_bytes"
    )
