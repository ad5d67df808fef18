"""Tests for upserts, incremental refreshes and compaction of stored tables."""

import re

import pytest
from pyspark.sql import functions as F

from marketlake.expected import expected_sql
from marketlake.operators import key_filter
from marketlake.plans import incremental, order_loads
from marketlake.plans.compaction import compact_table
from marketlake.plans.dashboard import read_published_rows
from marketlake.plans.lake import Lake, clean_and_publish
from marketlake.plans.refined import build_refined
from marketlake.plans.trusted import trusted_orders
from marketlake.reports.categories import monthly_category_orders
from marketlake.session import settings
from marketlake.sources import catalog, stored_table
from marketlake.sources.stored_table import StoredTable, IncompleteTableError
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import ORDERS
from marketlake.tables import Marketplace, read_trusted_zone
from tests.builders import to_multiset, build_source, records, collect_rows, utc
from tests.comparison import assert_matches_sql, open_export

EXISTING_ROWS = [
    ("a", 1, "2018-01"),
    ("a", 1, "2018-02"),
    ("b", 5, "2018-03"),
    ("c", None, None),
]
INCOMING_ROWS = [("a", 2, None), ("c", 0, "2018-02"), ("d", 1, "2019-01")]
MERGED_ROWS = [*INCOMING_ROWS, ("b", 5, "2018-03")]


def versions(spark, rows):
    return create_summary_df(spark, rows, "key STRING, version INT, month STRING")


def upsert(table, rows):
    table.upsert(versions(table.spark, rows), ["key"], ["version"])


def stop(*_, **__):
    raise InterruptedError


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "orders"), "month")
    table.write(versions(spark, EXISTING_ROWS))
    return table


def test_upsert_rewrites_no_partitions_and_fold_rewrites_only_affected_ones(
    spark, tmp_path, table
):
    original_files = set(tmp_path.glob("orders/month=*/part-*"))
    upsert(table, INCOMING_ROWS)
    assert to_multiset(table.read()) == to_multiset(MERGED_ROWS)
    assert set(tmp_path.glob("orders/month=*/part-*")) == original_files

    table.fold()
    assert (
        to_multiset(spark.read.parquet(table.path))
        == to_multiset(table.read())
        == to_multiset(MERGED_ROWS)
    )
    assert [file.parent.name for file in original_files if file.exists()] == [
        "month=2018-03"
    ]


@pytest.mark.parametrize("month_column", ["month", None])
def test_stale_versions_are_ignored_before_and_after_fold(
    spark, tmp_path, monkeypatch, month_column
):
    table = StoredTable(spark, str(tmp_path / "orders"), month_column)
    table.write(versions(spark, EXISTING_ROWS))
    catalog.create_database(spark, "versioned", str(tmp_path / "database"))
    catalog.register_table(spark, "versioned", "orders", table.path)
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SHARE", 0)
    for batch, max_bytes in (
        ([*INCOMING_ROWS, ("b", 4, "2018-01")], 2**20),
        ([], 0),
        ([("a", 1, None)], 2**20),
    ):
        monkeypatch.setattr(stored_table, "MAX_CHANGE_BYTES", max_bytes)
        upsert(table, batch)
        catalog.refresh_registered_tables(spark, table.path)
        assert table.has_changes() == bool(max_bytes)
        assert (
            to_multiset(table.read())
            == to_multiset(spark.table("versioned.orders"))
            == to_multiset(MERGED_ROWS)
        )


def test_change_file_compaction_recovers_after_interruption(
    tmp_path, table, monkeypatch
):
    original_files = set(tmp_path.glob("orders/month=*/part-*"))
    upsert(table, INCOMING_ROWS[:2])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_table, "MAX_SMALL_FILES", 1)
        patch.setattr(StoredTable, "_apply", stop)
        upsert(table, INCOMING_ROWS[2:])
    with pytest.raises(IncompleteTableError):
        table.read()
    table.recover()

    assert to_multiset(table.read()) == to_multiset(MERGED_ROWS)
    assert len(list(tmp_path.glob("orders/_changes/rows/part-*"))) == 1
    assert set(tmp_path.glob("orders/month=*/part-*")) == original_files


def test_interrupted_fold_blocks_reads_until_next_upsert(
    spark, tmp_path, table, monkeypatch
):
    upsert(table, [("a", 2, "2018-03")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_empty_month", stop)
        table.fold()
    with pytest.raises(IncompleteTableError):
        read_trusted_zone(spark, str(tmp_path))
    upsert(table, [("a", 2, "2018-03")])

    stored_df = read_trusted_zone(spark, str(tmp_path))["orders"]
    assert to_multiset(stored_df) == to_multiset(
        [("a", 2, "2018-03"), *EXISTING_ROWS[2:]]
    )


class TestCompaction:
    def load(self, spark, path, *partition_columns):
        month = F.element_at(
            F.lit(["2018-01", None]), (F.col("id") % 2 + 1).cast("int")
        )
        df = (
            spark.range(0, 600, 1, 3)
            .select(F.col("id") % 250, month)
            .toDF("x", "month")
        )
        for batch_df in (df, df, df.limit(1).withColumn("month", F.lit("2018-02"))):
            batch_df.write.partitionBy(*partition_columns).parquet(path, mode="append")
        return to_multiset(spark.read.parquet(path))

    def test_compacts_only_fragmented_partitions(self, spark, tmp_path):
        path = str(tmp_path / "table")
        expected_rows = self.load(spark, path, "month")
        (unchanged_file,) = tmp_path.glob("table/month=2018-02/part-*")
        report_df = compact_table(spark, path).drop("bytes_before")
        assert to_multiset(report_df) == to_multiset(
            [("2018-01", 6, 1), (None, 6, 1), ("2018-02", 1, 1)]
        )
        assert (
            to_multiset(spark.read.parquet(path)) == expected_rows
            and unchanged_file.exists()
        )

    def test_unpartitioned_table_recovers_from_interruption_and_compacts_to_target_size(
        self, spark, tmp_path, monkeypatch
    ):
        path = str(tmp_path / "table")
        expected_rows = self.load(spark, path)
        target_bytes = (
            sum(file.stat().st_size for file in tmp_path.glob("table/part-*")) // 3 + 1
        )

        def interrupt_after_partial_write(*_):
            spark.range(1).write.parquet(path, mode="overwrite")
            stop()

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoredTable, "_apply", interrupt_after_partial_write)
            compact_table(spark, path, target_bytes)
        # The retry first commits the three pending files, then recomputes the table size.
        ((month, files_before, bytes_before, files_after),) = collect_rows(
            compact_table(spark, path, target_bytes)
        )
        assert (month, files_before, files_after) == (
            None,
            3,
            -(-bytes_before // target_bytes),
        )
        assert to_multiset(spark.read.parquet(path)) == expected_rows

    def test_replace_keeps_existing_files_on_row_count_mismatch(self, table):
        with pytest.raises(RuntimeError, match="does not hold the 2 rows"):
            table.replace(table.read(), ["2018-01"], expected_rows=2)
        assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_incremental_loads_match_full_rebuild(
    spark, awkward_export, tmp_path, monkeypatch
):
    lake = Lake(str(tmp_path / "lake"))
    updates_df = Marketplace(spark, awkward_export).raw("order_updates")
    batches = [updates_df.filter(F.col("update_id") % 4 == i) for i in range(4)]
    clean_and_publish(spark, awkward_export, lake_root=lake.root)
    unchanged_files = [
        *tmp_path.glob("lake/refined/q2*/part-*"),
        *tmp_path.glob("lake/*/sellers/part-*"),
    ]
    narrowed_calls = []
    original_narrowed = order_loads._narrowed
    monkeypatch.setattr(
        order_loads,
        "_narrowed",
        lambda *args: narrowed_calls.append(1) or original_narrowed(*args),
    )

    order_loads.load_order_updates(spark, lake.root, batches[0])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(order_loads, "_narrowed", stop)
        order_loads.load_order_updates(spark, lake.root, batches[1])
    order_loads.load_order_updates(spark, lake.root, batches[2])
    incremental_rows = to_multiset(
        order_loads.load_order_updates(spark, lake.root, batches[3].union(batches[0]))
    )

    expected_orders = open_export(awkward_export).sql(
        expected_sql(incremental.merge_order_updates)
    )
    orders_df = spark.createDataFrame(expected_orders.to_arrow_table())
    rebuilt_lake = Lake(str(tmp_path / "rebuilt"))
    source = read_trusted_zone(spark, lake.trusted) | {"orders": orders_df}
    clean_and_publish(spark, source, lake_root=rebuilt_lake.root)
    assert incremental_rows == to_multiset(
        read_published_rows(spark, rebuilt_lake.refined)
    )
    assert len(unchanged_files) > 1 and all(file.exists() for file in unchanged_files)
    # Only the last load found valid stored aggregates, so only it limited the join to its own orders.
    assert len(narrowed_calls) == 1


def test_first_incremental_load_reuses_aggregates_from_publish(
    spark, awkward_export, tmp_path, monkeypatch
):
    root = str(tmp_path)
    publish = order_loads.build_refined_with_sums
    clean_and_publish(spark, awkward_export, lake_root=root, publish=publish)
    narrowed_calls = []
    original_narrowed = order_loads._narrowed
    monkeypatch.setattr(
        order_loads,
        "_narrowed",
        lambda *args: narrowed_calls.append(1) or original_narrowed(*args),
    )

    updates_df = Marketplace(spark, awkward_export).raw("order_updates")
    incremental_df = order_loads.load_order_updates(spark, root, updates_df)

    assert len(narrowed_calls) == 1
    build_refined(spark, Lake(root).trusted, str(tmp_path / "rebuilt"))
    assert to_multiset(incremental_df) == to_multiset(
        read_published_rows(spark, str(tmp_path / "rebuilt"))
    )


@pytest.mark.parametrize("words", [1, key_filter.BITMAP_WORDS])
def test_key_filter_is_exact_and_applied_before_shuffle(
    spark, table, capsys, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", words)
    upsert(table, INCOMING_ROWS)
    keys_df = create_summary_df(
        spark, zip(["a", "a", "b", None, *map(str, range(999))]), "key STRING"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = table.read(key_filter.KeyFilter(keys_df, "key").pick)
        filtered_df.explain()
        assert to_multiset(filtered_df) == to_multiset(
            [("a", 2, None), ("b", 5, "2018-03")]
        )
    stages = capsys.readouterr().out.split("Exchange hashpartitioning")
    scan_stages = [
        stage
        for stage in stages
        if re.search(r"FileScan parquet \[key#\d+,version", stage)
    ]
    assert scan_stages and all("BroadcastHashJoin" in stage for stage in scan_stages)


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_export, tmp_path
):
    updates_df = Marketplace(spark, awkward_export).raw("order_updates")
    newer_df, older_df = (
        updates_df.filter(f"extracted_at {operator} '2017-01-20'")
        for operator in (">=", "<")
    )
    trusted_orders(spark, awkward_export, path=str(tmp_path))

    for batch_df in (newer_df, older_df, newer_df):
        merged_df = incremental.merge_order_updates(spark, str(tmp_path), batch_df)

    assert_matches_sql(
        merged_df.select(*ORDERS.columns, "update_id", "extracted_at"),
        open_export(awkward_export),
        expected_sql(incremental.merge_order_updates),
    )


def test_empty_update_batch_leaves_version_columns_null(spark, tmp_path):
    orders = records("order_id customer_id", ("o", "c"))
    source = build_source(spark, orders=orders, order_updates=[])
    trusted_orders(spark, source, path=str(tmp_path))
    merged_df = incremental.merge_order_updates(
        spark, str(tmp_path), source["order_updates"]
    )
    assert to_multiset(
        merged_df.select("order_id", "update_id", "extracted_at")
    ) == to_multiset([("o", None, None)])


def test_merge_raises_when_target_table_is_missing(spark, tmp_path):
    updates_df = build_source(spark, order_updates=[])["order_updates"]
    with pytest.raises(FileNotFoundError):
        incremental.merge_order_updates(spark, str(tmp_path), updates_df)


@pytest.mark.parametrize("merged_first", [False, True])
def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, merged_first
):
    order_columns = "order_id customer_id order_purchase_timestamp"
    unchanged_months = ["2018-02", "2018-04", "2018-05", "2018-06"]
    source = build_source(
        spark,
        orders=records(
            order_columns,
            ("moved", "c", "2018-01"),
            *(("still", "c", month) for month in unchanged_months),
        ),
        order_updates=records(
            f"{order_columns} update_id extracted_at",
            ("moved", "c", "2018-03", 1, utc(2019, 1, 1)),
        ),
        order_items=records("order_id product_id", ("moved", "p"), ("still", "p")),
        products=records("product_id product_category_name", ("p", "n")),
        category_translation=records("product_category_name", ("n",)),
    )
    root = str(tmp_path / "refined")
    updates_df = source.pop("order_updates")
    published_table = incremental.get_monthly_orders_table(spark, root)
    incremental.refresh_monthly_orders(spark, source, root)
    unchanged_files = list(tmp_path.glob("refined/*/year_month=2018-02/part-*"))
    trusted_orders(spark, source, path=str(tmp_path / "orders"))
    merged_tables = {
        "orders": incremental.merge_order_updates(
            spark, str(tmp_path / "orders"), updates_df
        )
    }
    source |= {"order_updates": updates_df} | (merged_tables if merged_first else {})

    changes_df = incremental.refresh_monthly_category_orders(
        spark, source, refined_root=root
    )

    assert to_multiset(changes_df) == to_multiset(
        [
            ("2018-01", None, 1, 0),
            ("2018-03", None, 0, 1),
            *((month, None, 1, 1) for month in unchanged_months),
        ]
    )
    assert incremental.refresh_monthly_orders(spark, source, root) == []
    rebuilt_df = monthly_category_orders(spark, source | merged_tables)
    assert to_multiset(
        published_table.read().select(rebuilt_df.columns)
    ) == to_multiset(rebuilt_df)
    assert unchanged_files and all(file.exists() for file in unchanged_files)
