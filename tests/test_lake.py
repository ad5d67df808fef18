"""Tests for the jobs that write the lake: outputs, failure handling and recovery."""

import json
from pathlib import Path

import pytest

from marketlake.audits.quality import quarantine_blank_keys
from marketlake.audits.zones import EmptyZonesError, list_lake_layer, require_raw_zones
from marketlake.expected import expected_sql
from marketlake.operators.cleaning import ColumnCollisionError, MissingKeyColumnError
from marketlake.plans import delivered
from marketlake.plans.ingest import zone_ingest
from marketlake.plans.lake import Lake, land_and_clean, run_lake
from marketlake.plans.refined import REFINED_TABLES
from marketlake.plans.run import Run
from marketlake.plans.sql_reports import run_sql, run_sql_file
from marketlake.plans.trusted import build_trusted, register_trusted
from marketlake.reports.payments import payment_methods
from marketlake.sources import catalog
from marketlake.sources.csv_tables import read_csv_as_strings
from marketlake.sources.stored_table import IncompleteTableError
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import MARKETPLACE_TABLES, ORDER_PAYMENTS, ORDERS, SPECS
from marketlake.tables import Marketplace, read_trusted_zone
from tests.builders import (
    to_multiset,
    boundaries,
    build_source,
    records,
    collect_rows,
    utc,
    write_files,
)
from tests.comparison import assert_matches_sql, open_export


class SimulatedFailure(Exception):
    pass


class FailingRun(Run):
    """A run that fails while writing trusted order_items, leaving a simulated corrupt part file."""

    def once(self, spark, path, write):
        if path.endswith("/trusted/order_items"):
            write_files(Path(path), {"part-0.parquet": "cut off"})
            raise SimulatedFailure
        return super().once(spark, path, write)


def data_files(directory):
    return sorted(Path(directory).rglob("part-*"))


class TestRestart:
    @pytest.fixture(scope="class")
    @staticmethod
    def restarted(spark, awkward_export, tmp_path_factory):
        """Return a lake completed on retry and the orders files written by the failed attempt."""
        lake = Lake(str(tmp_path_factory.mktemp("lake")))
        with pytest.raises(SimulatedFailure):
            run_lake(
                spark, awkward_export, lake_root=lake.root, run=FailingRun("monday")
            )
        assert not Path(lake.refined).exists()
        committed_files = data_files(f"{lake.trusted}/orders")
        run_lake(spark, awkward_export, lake_root=lake.root, run=Run("monday"))
        return lake, committed_files

    @pytest.mark.parametrize("table", [spec.name for spec in MARKETPLACE_TABLES])
    def test_no_rows_are_lost_or_duplicated(
        self, spark, awkward_export, restarted, table
    ):
        lake, _ = restarted
        trusted_df = read_trusted_zone(spark, lake.trusted, [table])[table]
        assert trusted_df.columns == [*SPECS[table].columns, "ingested_at"]
        assert to_multiset(trusted_df.drop("ingested_at")) == to_multiset(
            Marketplace(spark, awkward_export)[table]
        )

    @pytest.mark.parametrize("table", REFINED_TABLES, ids=lambda table: table.folder)
    def test_refined_tables_match_expected_sql(
        self, spark, awkward_export, restarted, table
    ):
        lake, _ = restarted
        refined_df = table.read(spark, lake.refined)
        query = expected_sql(table.report)
        assert_matches_sql(refined_df, open_export(awkward_export), query, ordered=True)

    def test_committed_tables_are_not_rewritten(self, restarted):
        lake, committed_files = restarted
        assert (
            committed_files and data_files(f"{lake.trusted}/orders") == committed_files
        )

    def test_reading_uncommitted_table_raises(self, spark, tmp_path):
        spark.range(1).write.parquet(str(tmp_path / "sellers"))
        (tmp_path / "sellers/_temporary").mkdir()
        with pytest.raises(IncompleteTableError, match="sellers"):
            read_trusted_zone(spark, str(tmp_path))

    def test_writes_once_per_run_id(self, spark, tmp_path):
        results = [
            Run(run_id).once(
                spark, str(tmp_path), lambda attempt=attempt: {"attempt": attempt}
            )
            for attempt, run_id in enumerate(["monday", "monday", "tuesday"])
        ]
        assert [result["attempt"] for result in results] == [0, 0, 2]


class TestIngest:
    def test_ingests_downloaded_files_and_skips_missing_files(
        self, spark, tmp_path, caplog
    ):
        downloads = {
            "shop_orders_dataset.csv": "order_id,customer_id\no1,c1\n,\n",
            "product_category_name_translation.csv": "product_category_name\nlivros\n",
            "states.geojson": boundaries(),
        }
        source = write_files(tmp_path / "downloads", downloads)

        report_df = zone_ingest(spark, source, lake_root=str(tmp_path))

        assert collect_rows(report_df.select("source", "file", "row_count")) == [
            ("rds", "orders", 2),
            ("ec2", "category_translation", 1),
            ("url", "category_translation", 1),
            ("url", "state_boundaries", 2),
        ]
        assert "Skipping sellers for zone ec2" in caplog.text
        (geojson_file,) = data_files(tmp_path / "raw/url/state_boundaries")
        assert json.loads(geojson_file.read_text()) == json.loads(boundaries())
        assert collect_rows(report_df)[-1][-1] == round(
            geojson_file.stat().st_size / 1024, 1
        )

    def test_empty_raw_zones_fail_validation(self, spark, tmp_path, caplog):
        root = write_files(tmp_path, {"raw/rds/a.csv": "x", "raw/ec2/b/_SUCCESS": ""})
        with pytest.raises(EmptyZonesError):
            require_raw_zones(spark, list_lake_layer(spark, root, "raw"))
        assert caplog.messages == [
            f"Raw zone ec2 of {root} is not ok: no_data",
            f"Raw zone url of {root} is not ok: empty",
        ]

    def test_empty_zone_aborts_run_before_cleaning(self, spark, tmp_path, caplog):
        with pytest.raises(EmptyZonesError):
            run_lake(
                spark,
                build_source(spark, orders=[], sellers=[]),
                lake_root=str(tmp_path),
            )
        assert "Raw zone url" in caplog.text
        assert not (tmp_path / "trusted").exists()


class TestTrusted:
    @pytest.fixture
    def clean_orders(self, spark, tmp_path):
        def clean(csv_text, **options):
            lake = Lake(write_files(tmp_path, {"raw/rds/orders.csv": csv_text}))
            return collect_rows(build_trusted(spark, lake.raw, lake.trusted, **options))

        return clean

    def test_cleans_dirty_csv_into_typed_table(self, spark, tmp_path, clean_orders):
        csv_text = ' Order ID ,CUSTOMER_ID,Order Approved At,Note\no1,007,2018-02,"a\nb"\n  ,c,,\n'
        report = clean_orders(csv_text, specs=[ORDERS], ingested_at=utc(2020, 1, 1))
        trusted_df = spark.read.parquet(str(tmp_path / "trusted/orders"))
        assert report == [("orders", 2, 1, 1)]
        assert trusted_df.columns[:4] == [
            "order_id",
            "customer_id",
            "order_approved_at",
            "note",
        ]
        assert collect_rows(trusted_df) == [
            ("o1", "007", utc(2018, 2, 1), "a\nb", utc(2020, 1, 1))
        ]

    def test_column_name_collision_raises(self, clean_orders):
        with pytest.raises(ColumnCollisionError):
            clean_orders("Order ID,order_id,customer_id\n", specs=[ORDERS])

    def test_missing_tables_raise_unless_skipped(self, tmp_path, clean_orders):
        with pytest.raises(FileNotFoundError, match="customers"):
            clean_orders("order_id,customer_id\n")
        assert not (tmp_path / "trusted").exists()
        assert clean_orders("order_id,customer_id\n", skip_missing=True) == [
            ("orders", 0, 0, 0)
        ]

    def test_catalog_tables_refresh_after_rebuild(self, spark, tmp_path, clean_orders):
        for csv_rows, database in (("o1,c,x\n", "rebuilt"), ('o2,c,""\no3,c,\n', None)):
            csv_text = "order_id,customer_id,order_status\n" + csv_rows
            clean_orders(csv_text, specs=[ORDERS], database=database)
            assert spark.table("rebuilt.orders").count() == csv_rows.count("\n")
        register_trusted(spark, str(tmp_path / "trusted"), "rebuilt")
        assert collect_rows(catalog.describe_tables(spark, "rebuilt", ["orders"]))[
            2:
        ] == [
            ("orders", "order_status", 3, "string", 1),
            ("orders", "ingested_at", 4, "timestamp", 2),
        ]
        spark.sql("DROP DATABASE rebuilt CASCADE")
        assert data_files(tmp_path / "trusted/orders")

    def test_catalog_tables_reflect_schema_and_partition_changes(
        self, spark, clean_orders
    ):
        clean_orders("order_id,customer_id\no1,c\n", specs=[ORDERS], database="relaid")
        assert spark.table("relaid.orders").count() == 1
        csv_text = "order_id,customer_id,order_purchase_timestamp\no2,c,2018-02\n"
        clean_orders(csv_text, specs=[ORDERS], orders_by_month=True)
        rebuilt_df = spark.table("relaid.orders").select("order_id", "purchase_month")
        assert collect_rows(rebuilt_df) == [("o2", "2018-02")]

    def test_managed_table_is_not_replaced(self, spark, tmp_path):
        catalog.create_database(spark, "owned", str(tmp_path))
        spark.range(2).write.saveAsTable("owned.orders")
        with pytest.raises(ValueError, match="not an external table"):
            catalog.register_table(spark, "owned", "orders", str(tmp_path))
        assert spark.table("owned.orders").count() == 2

    def test_quarantine_preserves_raw_values_of_rejected_rows(self, spark, tmp_path):
        orders = records(
            "order_id customer_id order_approved_at", ("o", " ", "x"), ("o", "c", "")
        )
        tables = {spec.name: [] for spec in MARKETPLACE_TABLES} | {"orders": orders}
        source = build_source(spark, **tables)
        for _ in range(2):
            quarantine_blank_keys(spark, source, quarantine_root=str(tmp_path))
        quarantined_df = spark.read.parquet(str(tmp_path / "orders"))
        assert collect_rows(
            quarantined_df.select("order_approved_at", "key_column", "reason")
        ) == [("x", "customer_id", "spaces")]


class TestValuesAsDelivered:
    def test_preserves_raw_csv_values_and_rejects_invalid_numbers(
        self, spark, tmp_path, caplog
    ):
        rows = [
            ("o1", "01", "a\r\nb", "3.0", "12,50"),
            ("o2", "05", "a\r\nb", "3.0", "1.50"),
        ]
        lines = [
            ORDER_PAYMENTS.columns,
            *([f'"{value}"' for value in row] for row in rows),
        ]
        csv_text = "".join(",".join(line) + "\r\n" for line in lines)
        source = write_files(tmp_path / "in", {"order_payments.csv": csv_text})
        lake = Lake(str(tmp_path))

        report_df = land_and_clean(
            spark, source, lake_root=lake.root, specs=[ORDER_PAYMENTS]
        )

        trusted_path = f"{lake.trusted}/order_payments"
        raw_df = read_csv_as_strings(
            spark, f"{lake.raw}/rds/order_payments", ORDER_PAYMENTS
        )
        assert to_multiset(raw_df) == to_multiset(rows)
        trusted_df = spark.read.parquet(trusted_path).drop("ingested_at")
        assert collect_rows(trusted_df) == [("o2", 5, "a\r\nb", 3, 1.5)]
        assert (
            collect_rows(spark.read.parquet(f"{trusted_path}/_quarantine/bad_number"))
            == rows[:1]
        )
        assert (
            collect_rows(report_df) == [("order_payments", 2, 1, 1)]
            and "bad numbers" in caplog.text
        )
        with pytest.raises(
            Exception, match="payment_value holds a value that is no double: 12,50"
        ):
            payment_methods(spark, source).collect()

    def test_normalizes_parquet_column_names_and_requires_key_column(
        self, spark, tmp_path
    ):
        schema = "`Order ID` BIGINT, ` Payment Value` STRING, PAYMENT_TYPE STRING"
        payments_df = create_summary_df(spark, [(7, "2.5", "card")], schema)
        path = tmp_path
        payments_df.write.parquet(str(path / ORDER_PAYMENTS.parquet_name))
        assert collect_rows(payment_methods(spark, str(path))) == [
            ("card", 1, 2.5, 2.5)
        ]
        missing_key_df = payments_df.drop("Order ID")
        missing_key_df.write.parquet(
            str(path / ORDER_PAYMENTS.parquet_name), "overwrite"
        )
        with pytest.raises(MissingKeyColumnError, match="order_id"):
            payment_methods(spark, str(path))


class TestDeliveries:
    FILES = {
        "order_payments/_a.csv": (
            '\ufeff Order ID,payment_value,Payment Installments,a.b\r\n"o\r\n1",1.5,05,x\r\n\r\n'
            'o2,,5.0,""\r\n ,1,1,\r\no3,"12,50",1,\r\no4,NaN,1,\r\no5,1,4.5,\r\n,short'
        ),
        "order_payments/clash.csv": "order_id,Order ID\n1\n",
        "order_payments/empty.csv": "",
        "unknown/b.csv": "order_id\no\n",
    }

    def test_every_record_is_loaded_or_quarantined_unchanged(self, spark, tmp_path):
        lake = Lake(str(tmp_path / "lake"))
        first_delivery = {"sellers/s.csv": "seller_id\ns\n"}
        delivered.ingest_deliveries(
            spark, write_files(tmp_path / "first", first_delivery), lake.root
        )
        delivery_dir = write_files(tmp_path / "second", self.FILES)

        assert to_multiset(
            delivered.ingest_deliveries(spark, delivery_dir, lake.root)
        ) == to_multiset(
            [
                ("_a.csv", "trusted", 2, 11.5, 6),
                ("_a.csv", "blank_key", 1, None, None),
                ("_a.csv", "bad_number", 3, None, None),
                ("_a.csv", "ragged", 1, None, None),
                ("clash.csv", "bad_header", 1, None, None),
            ]
        )
        raw_rows = spark.read.parquet(f"{lake.raw}/rds/order_payments").collect()
        assert {f"order_payments/{row.path}": row.content for row in raw_rows} == {
            path: text
            for path, text in self.FILES.items()
            if not path.startswith("unknown")
        }
        trusted_tables = read_trusted_zone(spark, lake.trusted)
        assert trusted_tables["sellers"].isEmpty()
        assert to_multiset(
            trusted_tables["order_payments"][
                "order_id", "payment_installments", "`a.b`"
            ]
        ) == to_multiset([("o\r\n1", 5, "x"), ("o2", 5, None)])
        quarantined_df = spark.read.parquet(f"{lake.quarantine}/order_payments").drop(
            "header"
        )
        assert ("_a.csv", "bad_number", 'o3,"12,50",1,') in collect_rows(quarantined_df)

    def test_dropped_record_fails_reconciliation(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(delivered, "stamp_ingestion", lambda df: df.limit(1))
        with pytest.raises(delivered.ReconciliationError, match="_a.csv is off by -1"):
            delivered.ingest_deliveries(
                spark, write_files(tmp_path, self.FILES), str(tmp_path)
            )


class TestSql:
    def test_sql_file_allows_bom_comments_and_trailing_semicolon(self, spark, tmp_path):
        query = "\ufeff-- it's;\nWITH s AS (FROM sellers) SELECT '{a};', count(*) FROM s; -- end"
        source = build_source(spark, sellers=records("seller_id", ("s",), (" ",)))
        path = write_files(tmp_path, {"report.sql": query}) + "/report.sql"
        assert collect_rows(run_sql_file(spark, source, path)) == [("{a};", 1)]

    def test_preserves_existing_temp_views(self, spark):
        spark.range(5).createTempView("products")
        source = build_source(spark, products=[])
        try:
            count_df = run_sql(spark, source, "SELECT count(*) FROM products")
            assert (collect_rows(count_df), spark.table("products").count()) == (
                [(0,)],
                5,
            )
        finally:
            spark.catalog.dropTempView("products")
