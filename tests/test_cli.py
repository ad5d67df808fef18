"""End-to-end CLI tests, from source export to dashboard."""

import re

import pytest

from marketlake.audits.zones import empty_zones
from marketlake.cli import main
from marketlake.reports.payments import ticket_by_state
from tests.builders import to_multiset, boundaries, write_files


@pytest.fixture
def command(spark, capsys):
    """Provide a helper that runs a CLI command, asserts its exit status, and returns stdout."""

    def run(*args, status=0):
        assert main(list(map(str, args)), spark) == status
        return capsys.readouterr().out

    return run


def test_pipeline_stages_build_lake(spark, command, small_export, tmp_path):
    raw, trusted, refined = (
        tmp_path / layer for layer in ("raw", "trusted", "refined")
    )
    output_path = tmp_path / "result"

    assert "state_boundaries" in command(
        "ingest", "--source", small_export, "--lake", tmp_path
    )
    assert command("verify", "--lake", tmp_path).count("|ok") == 3
    assert "rows_dropped" in command("clean", "--raw", raw, "--trusted", trusted)
    assert "ingested_at" in command(
        "catalog", "--trusted", trusted, "--database", "shop"
    )
    assert "q4_top_vendedores" in command(
        "publish", "--trusted", trusted, "--refined", refined
    )
    assert "15-30 days" in command("dashboard", "--refined", refined)
    assert "2018-11" in command("trend", "--refined", refined)
    assert " UTC" in command("freshness", "--lake", tmp_path)

    command(
        "report",
        "ticket_by_state",
        "--trusted",
        trusted,
        "--set",
        "k=3",
        "--output",
        output_path,
    )
    assert to_multiset(spark.read.parquet(str(output_path))) == to_multiset(
        ticket_by_state(spark, small_export, k=3)
    )

    write_files(
        tmp_path, {"query.sql": "SELECT count(ingested_at) > 0 AS loaded FROM sellers;"}
    )
    assert "true" in command("sql", tmp_path / "query.sql", "--catalog", "shop")


def test_refreshed_trend_matches_full_rebuild_after_merge(
    command, small_export, tmp_path
):
    source_args = ["--source", small_export]
    trusted = tmp_path / "trusted"
    refreshed_root = tmp_path / "refined"
    rebuilt_root = tmp_path / "rebuilt"
    command("run", *source_args, "--lake", tmp_path, "--orders-by-month")
    trend_before = command("trend", "--refined", refreshed_root)

    command("merge-updates", *source_args, "--orders", trusted / "orders")
    command("publish", "--trusted", trusted, "--refined", rebuilt_root)
    refresh_args = [
        "refresh_monthly_category_orders",
        "--set",
        f"refined_root={refreshed_root}",
    ]
    command("report", *refresh_args, *source_args)

    trend_after = command("trend", "--refined", refreshed_root)
    assert trend_before != trend_after == command("trend", "--refined", rebuilt_root)


def test_verify_logs_failing_zones_and_exits_with_1(command, tmp_path, caplog):
    command(
        "verify",
        "--lake",
        write_files(tmp_path, {"raw/ec2/sellers.csv": "x"}),
        status=1,
    )
    assert re.findall(r"Raw zone (\w+)", caplog.text) == ["rds", "url"]


def test_verify_checks_multi_lake_inventory(spark, command, awkward_export, caplog):
    command("verify", "--source", awkward_export, status=1)
    assert caplog.text.count("is not ok") == empty_zones(spark, awkward_export).count()


def test_delivered_files_can_be_listed_counted_and_read(command, tmp_path):
    files = {
        "sellers/a.csv": "Seller City,SELLER_ID\nsantos,s1\n",
        "states.json": boundaries(),
    }
    root = write_files(tmp_path / "deliveries", files)
    rejects_path = tmp_path / "rejects"
    assert "sellers/a.csv" in command("list", "--folder", root)
    assert command("deliveries", "--deliveries", root).count("skipped") == 8
    assert "santos" in command(
        "scan", "sellers", "--deliveries", root, "--rejects", rejects_path
    )
    assert "MultiPolygon" in command("boundaries", "--geojson", f"{root}/states.json")


def test_stream_reads_csv_files_and_resumes_from_checkpoint(command, tmp_path):
    header = (
        "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
    )
    path_args = [
        "--inbox",
        tmp_path,
        "--table",
        tmp_path / "t",
        "--checkpoint",
        tmp_path / "c",
    ]
    for name in ("a", "b"):
        write_files(
            tmp_path, {f"order_payments/{name}.csv": header + "o,1,card,1,10.25\n"}
        )
        output = command(
            "stream", "payment_totals", *path_args, "--state-partitions", 1
        )
    assert "20.5" in output


def test_error_message_includes_unknown_parameter(command, small_export):
    with pytest.raises(SystemExit, match="no parameter top; it has: status, k"):
        command("report", "ticket_by_state", "--source", small_export, "--set", "top=3")


def test_missing_table_exits_with_error(command, tmp_path, caplog):
    command("report", "payment_methods", "--source", tmp_path, status=1)
    assert "holds no table order_payments" in caplog.text
