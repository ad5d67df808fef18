"""Tests for the query plan properties that determine whether jobs scale."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from marketlake.audits.quality import payment_reconciliation
from marketlake.operators.joins import lookup
from marketlake.plans.colocated import colocate_orders
from marketlake.plans.lake import clean_source
from marketlake.plans.refined import REFINED_TABLES
from marketlake.plans.trusted import trusted_orders
from marketlake.reports import (
    categories,
    delivery,
    payments,
    products,
    reputation,
    reviews,
    sellers,
)
from marketlake.session import settings
from marketlake.sources.catalog import read_tables
from marketlake.specs import ORDER_ITEMS, ORDER_PAYMENTS, SELLERS, SPECS
from marketlake.streaming import standing
from marketlake.workspace import materialize
from tests.builders import to_multiset, collect_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_export, plan_of):
    plan = plan_of(payments.ticket_by_state(spark, small_export))
    assert "EqualTo(order_status,delivered)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:string,customer_id:string,order_status:string",
        "customer_id:string,customer_state:string",
        "order_id:string,payment_value:double",
    }
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "table", REFINED_TABLES, ids=lambda table: table.report.__name__
)
def test_published_reports_scan_each_table_once_without_forced_broadcasts(
    spark, small_export, plan_of, table
):
    with settings(spark, NO_BROADCASTS):
        plan = plan_of(table.report(spark, small_export))
    scan_locations = re.findall(r"Location: .*", plan)
    assert len(scan_locations) == len(set(scan_locations))
    assert not re.search("Broadcast|Cartesian|Python|review_comment", plan)


def test_month_filter_prunes_partitions(spark, small_export, plan_of):
    orders_df = trusted_orders(spark, small_export).filter("purchase_month = '2018-01'")
    assert re.search(
        r"PartitionFilters: .*purchase_month#\d+ = 2018-01", plan_of(orders_df)
    )


def test_bucketed_orders_are_joined_without_a_shuffle(
    spark, small_export, tmp_path, plan_of
):
    trusted_path = str(tmp_path / "trusted")
    bucketed_path = str(tmp_path / "bucketed")
    clean_source(
        spark, small_export, trusted_path, [ORDER_ITEMS, ORDER_PAYMENTS, SELLERS]
    )
    for _ in range(2):
        status_df = colocate_orders(spark, trusted_path, "colocated", 4, bucketed_path)

    reconciliation_df = payment_reconciliation(
        spark, read_tables(spark, "colocated", SPECS)
    )

    assert dict(collect_rows(status_df)) == {
        "order_items": True,
        "order_payments": True,
        "sellers": False,
    }
    assert "Exchange" not in plan_of(reconciliation_df)
    assert to_multiset(reconciliation_df) == to_multiset(
        payment_reconciliation(spark, small_export)
    )


def test_published_reports_do_not_shuffle_bucketed_tables_on_order_id(
    spark, small_export, tmp_path, plan_of
):
    clean_source(spark, small_export, str(tmp_path))
    colocate_orders(spark, str(tmp_path), "published", buckets=4)
    tables = read_tables(spark, "published", SPECS)
    for report in (
        reviews.negative_reviews_by_category,
        delivery.delivery_vs_score,
        partial(sellers.top_sellers, min_orders=1),
        reviews.rating_by_category,
    ):
        with settings(spark, NO_BROADCASTS):
            assert not re.search(
                "Exchange.*order_id", plan_of(report(spark, tables), "simple")
            )
        assert collect_rows(report(spark, tables)) == collect_rows(
            report(spark, small_export)
        )


@pytest.mark.parametrize("pushed_keys", [0, 10])
def test_micro_batch_join_does_not_shuffle_static_table(
    spark, plan_of, monkeypatch, pushed_keys
):
    monkeypatch.setattr(standing, "MAX_PUSHED_KEYS", pushed_keys)
    static_table = standing.BucketedStaticTable(
        spark.range(1_000).selectExpr("id AS key", "-id AS x"), "key"
    )
    with settings(spark, NO_BROADCASTS):
        joined_df = static_table.joined_to(
            materialize(spark.range(4).selectExpr("id DIV 3 AS key"))
        )
        plan = plan_of(joined_df, "simple")
    assert to_multiset(joined_df) == to_multiset([(0, 0)] * 3 + [(1, -1)])
    if pushed_keys:
        assert "PushedFilters: [In(key, [0,1])" in plan
    else:
        # Check for a shuffle between the semi join on the batch keys and the bucketed table scan.
        assert "Exchange" not in re.search(r"(?s)LeftSemi(.*?)Bucketed: true", plan)[1]


def test_product_sketch_preserves_scan_partitions(spark, small_export, plan_of):
    plan = plan_of(products.approx_best_selling_products(spark, small_export), "simple")
    assert "SPARK_PARTITION_ID" in plan and "Coalesce" not in plan


def test_table_with_skewed_order_id_is_not_bucketed(spark, awkward_export, tmp_path):
    clean_source(spark, awkward_export, str(tmp_path), [ORDER_ITEMS])
    status_df = colocate_orders(spark, str(tmp_path), "hot", buckets=16)
    assert collect_rows(status_df) == [("order_items", False)]
    assert not spark.table("hot.order_items").isEmpty()


def test_top_products_applies_group_limit_before_shuffle(spark, small_export, plan_of):
    plan = plan_of(products.top_products_per_category(spark, small_export), "simple")
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_revenue_cube_aggregates_orders_before_expand(spark, small_export, plan_of):
    plan = plan_of(categories.revenue_cube(spark, small_export), "simple")
    (expand_node,) = re.findall("Expand .*", plan)
    assert "order_id" not in expand_node


def test_seller_timeline_is_partitioned_by_block(spark, small_export, plan_of):
    plan = plan_of(reputation.seller_rating_at_purchase(spark, small_export), "simple")
    sort_nodes = re.findall(r"Sort \[.*\bat#.*", plan)
    assert sort_nodes and all("_block" in node for node in sort_nodes)


def test_lookup_splits_skewed_partition_unlike_plain_join(spark, plan_of):
    """One key has a third of the fact rows, and the lookup table is aggregated by the join key."""
    facts_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(60_000).groupBy(F.col("id").alias("key")).count()
    skew_settings = NO_BROADCASTS | {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }

    def uses_skew_join(joined_df):
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        totals_df.collect()
        return "skew=true" in plan_of(totals_df, "simple")

    with settings(spark, skew_settings):
        assert uses_skew_join(lookup(facts_df, lookup_df, "key"))
        assert not uses_skew_join(facts_df.join(lookup_df, "key"))
