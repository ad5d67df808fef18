"""Streaming tests with out-of-order edge-case rows and a restart from the checkpoint."""

import random
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketlake.registry import STREAMS
from marketlake.reports.categories import monthly_category_orders
from marketlake.reports.payments import totals_by_payment_type
from marketlake.streaming import sinks
from marketlake.streaming.feeds import read_file_stream
from marketlake.streaming.orders import FIRST_SEEN_MONTH
from marketlake.tables import Marketplace
from tests.builders import (
    build_arrow_table,
    generate_edge_case_rows,
    to_multiset,
    collect_rows,
)


@pytest.fixture
def market(spark, awkward_export):
    return Marketplace(spark, awkward_export)


@pytest.fixture
def replay(spark, awkward_export, tmp_path):
    """Return a function that streams half the rows, then resumes from the checkpoint for the rest."""

    def write_input_file(spec, half):
        rows = list(generate_edge_case_rows()[spec.name])
        random.Random(spec.name).shuffle(rows)
        input_dir = tmp_path / spec.name
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            build_arrow_table(spec.name, rows[half::2]), input_dir / f"{half}.parquet"
        )

    def run_stream(name, halves=(0, 1)):
        stream = STREAMS[name]
        sink = sinks.Sink(
            str(tmp_path / "table"), str(tmp_path / "progress"), state_partitions=2
        )
        source_args = [awkward_export] if stream.needs_source else []
        for half in halves:
            for spec in stream.feeds:
                write_input_file(spec, half)
            input_streams = [
                read_file_stream(
                    spark, str(tmp_path / spec.name), spec, file_format="parquet"
                )
                for spec in stream.feeds
            ]
            stream.start(*input_streams, *source_args, sink).awaitTermination()
        return stream.read(spark, sink.path)

    return run_stream


def test_trusted_items(replay, market):
    items_df = replay("trusted_items").filter("ingested_at IS NOT NULL")
    assert to_multiset(items_df.drop("ingested_at")) == to_multiset(
        market["order_items"]
    )


def test_payment_totals(replay, market):
    assert to_multiset(replay("payment_totals")) == to_multiset(
        totals_by_payment_type(market["order_payments"])
    )


def test_monthly_category_orders(spark, replay, awkward_export):
    expected_df = monthly_category_orders(spark, awkward_export)
    assert to_multiset(replay("monthly_category_orders")) == to_multiset(expected_df)


def test_daily_tickets_are_idempotent_on_batch_retry(replay, market, monkeypatch):
    original_write_table = sinks.write_table

    def write_then_fail(df, path):
        original_write_table(df, path)
        raise InterruptedError

    replay("daily_tickets", [0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "write_table", write_then_fail)
        replay("daily_tickets", [1])

    amount = F.col("payment_value").cast("decimal(18,2)")
    assert to_multiset(replay("daily_tickets", [1])) == to_multiset(
        market["orders"]
        .dropna(subset="order_purchase_timestamp")
        .join(market["customers"], "customer_id")
        .join(market["order_payments"], "order_id")
        .groupBy(F.to_date("order_purchase_timestamp"), "customer_state")
        .agg(
            F.count("*"),
            F.sum(amount).cast("double"),
            F.round(F.avg(amount), 2).cast("double"),
        )
    )


def test_distinct_reviews(replay, market):
    columns = ["review_id", "order_id", "review_score", "review_answer_timestamp"]
    assert to_multiset(replay("distinct_reviews")) == to_multiset(
        market["order_reviews"][columns].distinct()
    )


def test_negative_review_windows(replay, market):
    total_count = F.count("*")
    negative_count = F.count_if(F.col("review_score") <= 2)
    sliding_window = F.window("review_answer_timestamp", "7 days", "1 day")
    assert to_multiset(replay("negative_review_windows")) == to_multiset(
        market["order_reviews"]
        .join(market["order_items"], "order_id")
        .join(market["products"], "product_id")
        .join(market["category_translation"], "product_category_name")
        .groupBy(sliding_window["start"], "product_category_name_english")
        .agg(
            total_count,
            negative_count,
            100 * negative_count / total_count,
            total_count >= 30,
        )
    )


def test_delivery_review_matches(replay, market):
    delivered_at = F.col("order_delivered_customer_date")
    answered_at = F.col("review_answer_timestamp")
    delivery_days = F.datediff(delivered_at, "order_purchase_timestamp")
    expected = to_multiset(
        market["orders"]
        .join(market["order_reviews"], "order_id")
        .filter(answered_at.between(delivered_at, delivered_at + timedelta(days=30)))
        .select(
            "order_id",
            "review_id",
            delivered_at,
            answered_at,
            delivery_days,
            "review_score",
        )
    )
    assert expected and to_multiset(replay("delivery_review_matches")) == expected


def test_order_state(replay, market):
    columns = ["order_id", "extracted_at", "update_id", "order_status"]
    versions = defaultdict(set)
    for order_id, *version in collect_rows(market["order_updates"][columns]):
        versions[order_id].add(tuple(version))

    def get_expected_state(order_id):
        extracted_at, update_id, status = max(versions[order_id])
        delivered_timestamps = [
            ts for ts, _, status in versions[order_id] if status == "delivered"
        ]
        first_delivered_at = min(delivered_timestamps, default=None)
        return (
            order_id,
            update_id,
            extracted_at,
            status,
            len(versions[order_id]),
            first_delivered_at,
        )

    assert to_multiset(replay("order_state").drop(FIRST_SEEN_MONTH)) == to_multiset(
        map(get_expected_state, versions)
    )


def test_load_sessions(replay, market):
    sessions = []
    for bucket, _, size, modified_at in collect_rows(
        market["lake_objects"].sort("bucket_name", "last_modified")
    ):
        if (
            sessions
            and sessions[-1][0] == bucket
            and modified_at - sessions[-1][2] <= timedelta(minutes=30)
        ):
            _, started_at, _, file_count, total_size = sessions.pop()
            sessions.append(
                (bucket, started_at, modified_at, file_count + 1, total_size + size)
            )
        else:
            sessions.append((bucket, modified_at, modified_at, 1, size))
    assert to_multiset(replay("loads")) == to_multiset(sessions)
