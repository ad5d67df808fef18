"""Write records as JSON Lines, which, unlike a JSON array, supports parallel reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df`, using ISO 8601 UTC timestamps, and return the data read back."""
    df.write.options(**_TIMESTAMP_OPTIONS).json(
        path, mode="overwrite", ignoreNullFields=False
    )
    return df.sparkSession.read.options(**_TIMESTAMP_OPTIONS).json(path, df.schema)
