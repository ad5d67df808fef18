"""Export trusted tables as standalone files for downstream teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.json_lines import write_json
from marketlake.sources.parquet import write_table
from marketlake.tables import Marketplace, Source
from marketlake.workspace import make_unique_path


def export_parquet(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "order_payments",
    path: str | None = None,
) -> DataFrame:
    """Overwrite `path` with a trusted table as Snappy Parquet, and return the data read back."""
    return write_table(
        Marketplace(spark, source).whole(table),
        path or make_unique_path(spark, "export"),
    )


def export_json(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "order_reviews",
    path: str | None = None,
) -> DataFrame:
    """Overwrite `path` with a trusted table as JSON Lines, and return the data read back."""
    return write_json(
        Marketplace(spark, source).whole(table),
        path or make_unique_path(spark, "export"),
    )
