"""Trusted to refined: publish the tables that answer the five business questions."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.concurrency import once, run_each
from marketlake.plans.run import Run
from marketlake.reports.categories import monthly_category_orders
from marketlake.reports.delivery import delivery_vs_score
from marketlake.reports.payments import ticket_by_state
from marketlake.reports.relations import product_categories, review_totals
from marketlake.reports.reviews import negative_reviews_by_category
from marketlake.reports.sellers import top_sellers
from marketlake.sources import storage
from marketlake.sources.stored_table import StoredTable
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import GEOLOCATION, MARKETPLACE_TABLES
from marketlake.tables import Marketplace, Source, read_trusted_zone
from marketlake.workspace import materialize

ANALYSED_TABLES = tuple(spec for spec in MARKETPLACE_TABLES if spec is not GEOLOCATION)


@dataclass(frozen=True)
class RefinedTable:
    """A published report.

    Files do not preserve row order, so readers sort by `order` (a `-` prefix means descending).
    """

    question: str
    folder: str
    report: Callable[[SparkSession, Source], DataFrame]
    order: tuple[str, ...]
    blocks: tuple[Callable[[Marketplace], DataFrame], ...] = ()

    def sort_keys(self, prefix: str = "") -> list[Column]:
        return [
            F.desc(prefix + key[1:]) if key.startswith("-") else F.asc(prefix + key)
            for key in self.order
        ]

    def read(self, spark: SparkSession, refined_root: str) -> DataFrame:
        df = StoredTable.at(spark, storage.join_path(refined_root, self.folder)).read()
        return df.orderBy(*self.sort_keys())


# Downstream consumers depend on these question labels and folder names.
STATE_TICKETS = RefinedTable(
    "Q1", "q1_ticket_por_estado", ticket_by_state, ("-avg_ticket", "customer_state")
)
NEGATIVE_REVIEWS = RefinedTable(
    "Q2",
    "q2_reviews_negativas",
    negative_reviews_by_category,
    ("-negative_rate_pct", "category"),
    (review_totals, product_categories),
)
DELIVERY_SCORES = RefinedTable(
    "Q3", "q3_entrega_vs_score", delivery_vs_score, ("min_days",), (review_totals,)
)
TOP_SELLERS = RefinedTable(
    "Q4",
    "q4_top_vendedores",
    top_sellers,
    ("-total_revenue", "seller_id", "seller_city", "seller_state"),
    (review_totals,),
)
MONTHLY_ORDERS = RefinedTable(
    "Q5",
    "q5_ordenes_mes_categoria",
    monthly_category_orders,
    ("year_month", "-total_orders", "category"),
    (product_categories,),
)
REFINED_TABLES = (
    STATE_TICKETS,
    NEGATIVE_REVIEWS,
    DELIVERY_SCORES,
    TOP_SELLERS,
    MONTHLY_ORDERS,
)


def build_refined(
    spark: SparkSession,
    trusted_root: str,
    refined_root: str,
    *,
    only: Sequence[RefinedTable] = REFINED_TABLES,
    run: Run | None = None,
) -> DataFrame:
    """Overwrite the refined tables and return each one's row count, path and duration in seconds.

    Each report is evaluated once, with its row count observed during the write. Intermediate
    DataFrames shared by several reports are also computed only once.
    """
    run = run or Run()
    trusted = read_trusted_zone(
        spark, trusted_root, [spec.name for spec in ANALYSED_TABLES]
    )
    market = Marketplace(spark, trusted)
    dependency_counts = Counter(dep for table in only for dep in table.blocks)
    shared_deps = {
        dep: once(lambda dep=dep: materialize(dep(market)))
        for dep, count in dependency_counts.items()
        if count > 1
    }

    def publish(table: RefinedTable) -> tuple:
        path = storage.join_path(refined_root, table.folder)

        def write() -> dict:
            start_time = time.monotonic()
            materialized = {
                dep.__name__: shared_deps[dep]()
                for dep in table.blocks
                if dep in shared_deps
            }
            report_df = table.report(spark, trusted | materialized)
            observation = Observation()
            StoredTable(spark, path).write(
                report_df.observe(observation, F.count("*").alias("rows"))
            )
            return {
                **observation.get,
                "seconds": round(time.monotonic() - start_time, 2),
            }

        metrics = run.once(spark, path, write)
        return table.question, table.folder, metrics["rows"], path, metrics["seconds"]

    return create_summary_df(
        spark,
        run_each(spark, publish, only),
        "query STRING, folder STRING, row_count BIGINT, path STRING, time_s DOUBLE",
    )
