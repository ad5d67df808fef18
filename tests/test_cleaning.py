"""Tests for the raw-to-trusted cleaning rules."""

from datetime import date, datetime

import pytest

from marketlake.operators import cleaning
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import ORDERS, TEXT, TableSpec
from marketlake.tables import Marketplace
from tests.builders import to_multiset, collect_rows, utc


def test_normalizes_column_names(spark):
    df = create_summary_df(spark, [], "` Order ID ` INT, `A  B` INT, `x.Y` INT")
    assert cleaning.with_normalized_column_names(df).columns == [
        "order_id",
        "a__b",
        "x.y",
    ]


def test_raises_on_column_name_collision(spark):
    with pytest.raises(cleaning.ColumnCollisionError, match="collide on order_id"):
        cleaning.with_normalized_column_names(
            create_summary_df(spark, [], "`Order ID` INT, order_id INT")
        )


def test_preserves_valid_rows_and_rejects_on_first_blank_key(spark):
    valid_rows = [("\t", 0), (" a ", 1), (" a ", 1)]
    df = create_summary_df(
        spark, [*valid_rows, ("", 1), ("  ", None), ("a", None)], "a STRING, b INT"
    )

    assert collect_rows(cleaning.drop_blank_keys(df, ["a", "b"])) == valid_rows
    assert collect_rows(cleaning.get_rejected_rows(df, ["a", "b"])) == [
        ("", 1, "a", "empty"),
        ("  ", None, "a", "spaces"),
        ("a", None, "b", "null"),
    ]


def test_drops_no_rows_without_key_columns(spark):
    df = create_summary_df(spark, [(None,)], "a STRING")
    assert cleaning.drop_blank_keys(df, []).count() == 1
    assert cleaning.get_rejected_rows(df, []).count() == 0


def test_cast_timestamps_handles_mixed_types_and_ignores_missing_columns(spark):
    df = create_summary_df(
        spark,
        [("soon", date(2020, 2, 3), datetime(2020, 2, 3, 4), "2020")],
        "text STRING, day DATE, clock TIMESTAMP_NTZ, unlisted STRING",
    )
    typed_df = cleaning.cast_timestamps(df, ["text", "day", "clock", "absent"])
    assert collect_rows(typed_df) == [
        (None, utc(2020, 2, 3), utc(2020, 2, 3, 4), "2020")
    ]


def test_ingestion_timestamp_is_identical_across_partitions(spark):
    df = spark.range(0, 100, numPartitions=4)
    assert cleaning.stamp_ingestion(df).select("ingested_at").distinct().count() == 1
    assert collect_rows(cleaning.stamp_ingestion(df, utc(2020, 1, 1)))[0] == (
        0,
        utc(2020, 1, 1),
    )


def test_spec_accepts_unnormalized_source_column_names(spark):
    spec = TableSpec(
        "returns", {"Return ID": TEXT, " At": TEXT}, ("Return ID",), (" At",)
    )
    df = create_summary_df(
        spark, [("r", "2020"), (" ", "2021")], "`Return ID` STRING, ` At` STRING"
    )
    assert collect_rows(cleaning.clean(df, spec)) == [("r", utc(2020, 1, 1))]


def test_cleaning_is_idempotent(spark, awkward_export):
    cleaned_df = Marketplace(spark, awkward_export)["orders"]
    assert to_multiset(cleaning.clean(cleaned_df, ORDERS)) == to_multiset(cleaned_df)
