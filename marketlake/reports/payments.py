"""Reports on customer spend by state and payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import amount, mean_amount
from marketlake.operators.quantiles import exact_median
from marketlake.operators.ranking import top_k
from marketlake.reports.relations import (
    orders_with_status,
    payment_aggregates,
    payment_totals,
    weighted_sum,
    with_customer_state,
)
from marketlake.specs import DELIVERED
from marketlake.tables import Marketplace, Source

TOP_STATES = 10


def _paid_orders_by_state(market: Marketplace, status: str | None) -> DataFrame:
    """Return one row per paid order and state, with its order-customer row count as `links`."""
    return (
        with_customer_state(market, orders_with_status(market, status))
        .groupBy("order_id", "customer_state")
        .agg(F.sum("accounts").alias("links"))
        .join(payment_totals(market), "order_id")
    )


def ticket_by_state(
    spark: SparkSession,
    source: Source,
    *,
    status: str | None = DELIVERED,
    k: int = TOP_STATES,
) -> DataFrame:
    """Return the top `k` customer states by mean payment, on delivered orders by default.

    The mean is per payment, so split payments lower it. Use `order_ticket_by_state` for
    the mean per order.
    """
    return top_states_by_avg_ticket(
        state_payments(Marketplace(spark, source), status), k
    )


def state_payments(market: Marketplace, status: str | None = DELIVERED) -> DataFrame:
    """Compute the payment totals per `customer_state` used by `ticket_by_state`."""
    payment_sums = (
        weighted_sum(name, "links").alias(name)
        for name in ("paid_cents", "paid_values")
    )
    orders = _paid_orders_by_state(market, status)
    return orders.groupBy("customer_state").agg(
        *payment_sums, F.count("*").alias("total_orders")
    )


def top_states_by_avg_ticket(state_totals: DataFrame, k: int = TOP_STATES) -> DataFrame:
    avg_ticket = mean_amount("paid_cents", "paid_values").alias("avg_ticket")
    state_stats = state_totals.select("customer_state", avg_ticket, "total_orders")
    return top_k(state_stats, "avg_ticket", k, ["customer_state"])


def ticket_by_state_all_orders(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the top `k` customer states by mean payment, over orders of any status."""
    top_states = ticket_by_state(spark, source, status=None, k=k)
    return top_states.toDF("estado", "ticket_promedio", "total_ordenes")


def order_ticket_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean and exact median spend per delivered order by state, summing split payments."""
    orders = _paid_orders_by_state(Marketplace(spark, source), DELIVERED)
    return exact_median(orders, ["customer_state"], "paid_cents").select(
        "customer_state",
        F.col("count").alias("total_orders"),
        (F.col("total") / (F.col("count") * 100)).alias("mean_ticket"),
        amount("median").alias("median_ticket"),
    )


def totals_by_payment_type(payments: DataFrame) -> DataFrame:
    """Compute count, total and mean value per payment type, from batch or streaming input."""
    return (
        payments.groupBy("payment_type")
        .agg(*payment_aggregates())
        .select(
            "payment_type",
            F.col("payments").alias("transactions"),
            amount("paid_cents").alias("total_value"),
            mean_amount("paid_cents", "paid_values").alias("avg_value"),
        )
    )


def payment_methods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transaction count, mean and total value per payment method, most used first."""
    return (
        totals_by_payment_type(Marketplace(spark, source)["order_payments"])
        .select(
            F.col("payment_type").alias("metodo_pago"),
            F.col("transactions").alias("total_transacciones"),
            F.col("avg_value").alias("valor_promedio"),
            F.col("total_value").alias("valor_total"),
        )
        .orderBy(F.desc("total_transacciones"), "metodo_pago")
    )
