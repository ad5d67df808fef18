"""Sessionize the stream of objects landing in each data lake into load runs.

A load is a sequence of objects with no gap longer than `GAP_MINUTES`. A session window would send
all objects of a busy bucket to one task and, without a watermark, emit every session in every
batch. The stream instead aggregates by bucket and slot, a tumbling window of `GAP_MINUTES`. Objects
in one slot always belong to the same load, so merging adjacent slots reconstructs loads exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.times import MICROS_PER_SECOND, elapsed_micros, year_month
from marketlake.streaming.sinks import Sink, read_upserted

GAP_MINUTES = 30
_SLOT_MONTH = "slot_month"


def keep_load_activity(objects: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain the activity table that `read_loads` reads."""
    slot_totals = (
        objects.groupBy(
            "bucket_name", F.window("last_modified", f"{GAP_MINUTES} minutes")
        )
        .agg(
            F.min("last_modified").alias("started_at"),
            F.max("last_modified").alias("ended_at"),
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        .withColumns(
            {"slot": F.col("window.start"), _SLOT_MONTH: year_month("window.start")}
        )
        .drop("window")
    )
    return sink.upsert(slot_totals, ["bucket_name", "slot"], _SLOT_MONTH)


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """Return the start time, end time, file count and total size of each load seen so far."""
    # A bucket has at most 48 slots per day, regardless of its object count.
    bucket_window = Window.partitionBy("bucket_name").orderBy("slot")
    gap_micros = elapsed_micros(F.lag("ended_at").over(bucket_window), "started_at")
    return (
        read_upserted(spark, path)
        .withColumn("opens_load", gap_micros > GAP_MINUTES * 60 * MICROS_PER_SECOND)
        .withColumn("load", F.count_if("opens_load").over(bucket_window))
        .groupBy("bucket_name", "load")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("files").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        .drop("load")
    )
