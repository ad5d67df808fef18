"""Registry of the reports and streams that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake import audits, models, plans
from marketlake import reports as report_package
from marketlake.sources.parquet import read_table
from marketlake.specs import (
    LAKE_OBJECTS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDER_UPDATES,
    ORDERS,
    TableSpec,
)
from marketlake.streaming import loads, orders, reviews
from marketlake.streaming.sinks import read_upserted


@cache
def reports() -> dict[str, Callable[..., DataFrame]]:
    """Auto-discover public functions with positional parameters `(spark, source)`, keyed by name."""
    reports_by_name = {}
    for package in (report_package, audits, models, plans):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), _is_report
            )
            reports_by_name.update(members)
    return dict(sorted(reports_by_name.items()))


def _is_report(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and inspect.getfullargspec(member).args == ["spark", "source"]
    )


@dataclass(frozen=True)
class StreamSpec:
    """Defines how to start a streaming query from its input `feeds` and read its output table."""

    start: Callable[..., StreamingQuery]
    feeds: tuple[TableSpec, ...]
    needs_source: bool = False
    read: Callable[[SparkSession, str], DataFrame] = read_table


STREAMS = {
    "trusted_items": StreamSpec(orders.keep_trusted_items, (ORDER_ITEMS,)),
    "payment_totals": StreamSpec(orders.keep_payment_totals, (ORDER_PAYMENTS,)),
    "monthly_category_orders": StreamSpec(
        orders.keep_monthly_category_orders, (ORDERS,), needs_source=True
    ),
    "daily_tickets": StreamSpec(
        orders.keep_daily_tickets, (ORDERS,), needs_source=True
    ),
    "order_state": StreamSpec(
        orders.keep_order_state, (ORDER_UPDATES,), read=read_upserted
    ),
    "distinct_reviews": StreamSpec(reviews.keep_distinct_reviews, (ORDER_REVIEWS,)),
    "negative_review_windows": StreamSpec(
        reviews.keep_negative_review_windows, (ORDER_REVIEWS,), needs_source=True
    ),
    "delivery_review_matches": StreamSpec(
        reviews.keep_delivery_review_matches, (ORDERS, ORDER_REVIEWS)
    ),
    "loads": StreamSpec(
        loads.keep_load_activity, (LAKE_OBJECTS,), read=loads.read_loads
    ),
}
