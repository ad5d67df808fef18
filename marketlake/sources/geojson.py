"""Read and write GeoJSON polygon feature collections, parsed to one row per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.csv_text import BYTE_ORDER_MARK
from marketlake.sources import storage
from marketlake.sources.listing import FileSet

# Polygon and MultiPolygon coordinates nest to different depths, so they are first read as strings.
COLLECTION_SCHEMA = """
    type STRING,
    features ARRAY<STRUCT<
        properties: STRUCT<code: STRING, name: STRING>,
        geometry: STRUCT<type: STRING, coordinates: STRING>>>,
    malformed STRING
"""
_POLYGON_SCHEMA = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
_READ_OPTIONS = {"columnNameOfCorruptRecord": "malformed"}


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the features of all GeoJSON files at `path`. See `parse_features` for the schema."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is nothing at {path}")
    files = FileSet(spark, path).read()
    return parse_features(
        files.withColumn("file_name", F.substring_index("path", "/", -1))
    )


def write_documents(files: DataFrame, path: str) -> None:
    """Overwrite `path`, writing each `content` value verbatim to its own `.json` file."""
    files.select("content").write.mode("overwrite").option("maxRecordsPerFile", 1).text(
        path
    )
    spark = files.sparkSession
    for name in storage.list_dir(spark, path):
        if name.endswith(".txt"):
            file_system, text_path = storage.resolve(
                spark, storage.join_path(path, name)
            )
            _, json_path = storage.resolve(
                spark, storage.join_path(path, f"{name[:-4]}.json")
            )
            file_system.rename(text_path, json_path)


def parse_features(files: DataFrame) -> DataFrame:
    """Parse features from `file_name` and `content` rows, skipping invalid feature collections.

    Columns: `file_name`, `position`, `code`, `name`, `geometry_type`, `coordinates` (JSON string)
    and `polygons`, an array of polygons, each an array of rings of [longitude, latitude] positions.
    """
    json_text = F.ltrim("content", F.lit(BYTE_ORDER_MARK))
    collection = F.from_json(json_text, COLLECTION_SCHEMA, _READ_OPTIONS).alias(
        "collection"
    )
    return _explode_features(
        files.select("file_name", collection).select("file_name", "collection.*")
    )


def _explode_features(collections: DataFrame) -> DataFrame:
    is_collection = (F.col("type") == "FeatureCollection") & F.col("malformed").isNull()
    features = collections.select(
        "file_name",
        F.posexplode(F.when(is_collection, F.col("features"))).alias("index", "item"),
    )
    geometry_type = F.col("item.geometry.type")
    coordinates = F.col("item.geometry.coordinates")
    polygons = F.when(
        geometry_type == "Polygon", F.array(F.from_json(coordinates, _POLYGON_SCHEMA))
    ).when(
        geometry_type == "MultiPolygon",
        F.from_json(coordinates, f"ARRAY<{_POLYGON_SCHEMA}>"),
    )
    return features.select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "item.properties.code",
        "item.properties.name",
        geometry_type.alias("geometry_type"),
        coordinates.alias("coordinates"),
        polygons.alias("polygons"),
    )


def describe_features(features: DataFrame) -> DataFrame:
    """Replace each feature's `polygons` column with its point count and bounding box."""
    lngs = F.transform("positions", lambda position: F.get(position, 0))
    lats = F.transform("positions", lambda position: F.get(position, 1))
    return features.withColumn("positions", F.flatten(F.flatten("polygons"))).select(
        "file_name",
        "position",
        "code",
        "name",
        "geometry_type",
        F.coalesce(F.array_size("positions"), F.lit(0)).alias("points"),
        F.array_min(lngs).alias("min_lng"),
        F.array_max(lngs).alias("max_lng"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
        "coordinates",
    )
