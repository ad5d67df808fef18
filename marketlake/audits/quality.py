"""Data quality audits for rejected rows, timestamps, duplicates, join loss and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.concurrency import run_each
from marketlake.functions.numbers import amount, zero_if_null
from marketlake.functions.text import is_not_blank, quoted
from marketlake.functions.times import STRICT_PATTERN, parse_time
from marketlake.operators.cleaning import (
    drop_blank_keys,
    has_non_blank_keys,
    get_rejected_rows,
    with_normalized_column_names,
)
from marketlake.operators.joins import union_by_name
from marketlake.reports.relations import item_totals, payment_totals
from marketlake.sources import storage
from marketlake.sources.parquet import write_table
from marketlake.specs import MARKETPLACE_TABLES, TableSpec
from marketlake.tables import Marketplace, Source
from marketlake.workspace import make_unique_path

# Joins used by the reports, as (left table, right table, join key).
REPORT_JOINS = (
    ("orders", "customers", "customer_id"),
    ("order_items", "orders", "order_id"),
    ("order_payments", "orders", "order_id"),
    ("order_reviews", "orders", "order_id"),
    ("order_reviews", "order_items", "order_id"),
    ("order_items", "products", "product_id"),
    ("order_items", "sellers", "seller_id"),
    ("products", "category_translation", "product_category_name"),
)


def _table_name_column(spec: TableSpec) -> Column:
    return F.lit(spec.name).alias("table_name")


def _get_valid_raw_rows(market: Marketplace, spec: TableSpec) -> DataFrame:
    """Return the raw rows with non-blank keys, leaving timestamps unparsed."""
    return drop_blank_keys(
        with_normalized_column_names(market.raw(spec.name)), spec.keys
    )


def cleaning_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that cleaning would drop from each table, without writing anything."""
    market = Marketplace(spark, source)

    def audit_table(spec: TableSpec) -> DataFrame:
        is_valid = has_non_blank_keys(spec.keys)
        return with_normalized_column_names(market.raw(spec.name)).agg(
            _table_name_column(spec),
            F.count("*").alias("rows_before"),
            F.count_if(is_valid).alias("rows_after"),
            F.count_if(~is_valid).alias("rows_dropped"),
        )

    return union_by_name(run_each(spark, audit_table, MARKETPLACE_TABLES))


def quarantine_blank_keys(
    spark: SparkSession, source: Source, *, quarantine_root: str | None = None
) -> DataFrame:
    """Quarantine rows with blank keys, one directory per table, and count them by reason.

    Rows are written as is, with `key_column` and `reason` added, so they can be fixed upstream.
    """
    market = Marketplace(spark, source)
    root = quarantine_root or make_unique_path(spark, "quarantine")

    def quarantine_rows(spec: TableSpec) -> DataFrame:
        rejected_df = get_rejected_rows(
            with_normalized_column_names(market.raw(spec.name)), spec.keys
        )
        quarantined_df = write_table(rejected_df, storage.join_path(root, spec.name))
        return quarantined_df.select(_table_name_column(spec), "key_column", "reason")

    rejected_df = union_by_name(run_each(spark, quarantine_rows, MARKETPLACE_TABLES))
    return rejected_df.groupBy(*rejected_df.columns).agg(
        F.count("*").alias("row_count")
    )


def timestamp_cast_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing, strict-format, leniently parsed and unparsable values per timestamp column."""
    market = Marketplace(spark, source)

    def profile_column(column: str) -> Column:
        raw, parsed = F.col(column), F.col(f"_{column}")
        is_strict = raw.rlike(STRICT_PATTERN) & parsed.isNotNull()
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count_if(~is_not_blank(raw)).alias("missing_values"),
            F.count_if(is_strict).alias("strict_values"),
            (F.count(parsed) - F.count_if(is_strict)).alias("loose_values"),
            F.count_if(parsed.isNull() & is_not_blank(raw)).alias("unparsable_values"),
            F.min(parsed).alias("earliest"),
            F.max(parsed).alias("latest"),
        )

    def audit_table(spec: TableSpec) -> DataFrame:
        return (
            _get_valid_raw_rows(market, spec)
            .select(*(F.col(column).cast("string") for column in spec.times))
            .withColumns({f"_{column}": parse_time(column) for column in spec.times})
            .agg(F.array(*map(profile_column, spec.times)).alias("columns"))
            .select(_table_name_column(spec), F.inline("columns"))
        )

    return union_by_name(audit_table(spec) for spec in MARKETPLACE_TABLES if spec.times)


def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate rows, duplicate keys and keys with conflicting rows for each table."""
    market = Marketplace(spark, source)

    def audit_table(spec: TableSpec) -> DataFrame:
        valid_df = _get_valid_raw_rows(market, spec)
        key_counts_df = (
            valid_df.groupBy(*map(quoted, valid_df.columns))
            .agg(F.count("*").alias("_copies"))
            .groupBy(*spec.identity)
            .agg(F.sum("_copies").alias("rows"), F.count("*").alias("variants"))
        )
        return key_counts_df.agg(
            _table_name_column(spec),
            zero_if_null(F.sum("rows")).alias("row_count"),
            zero_if_null(F.sum("variants")).alias("distinct_rows"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("rows") > 1).alias("repeated_keys"),
            F.count_if(F.col("variants") > 1).alias("conflicting_keys"),
            zero_if_null(F.max("rows")).alias("max_rows_per_key"),
        )

    return union_by_name(
        run_each(
            spark, audit_table, [spec for spec in MARKETPLACE_TABLES if spec.identity]
        )
    )


def join_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that each report join silently drops or fans out.

    Only per-key counts are joined, so the audit stays cheap even when the real join would explode.
    """
    market = Marketplace(spark, source)
    n_rows = F.col("rows")
    n_matches = zero_if_null("matches")
    metrics = [
        zero_if_null(F.sum(n_rows)).alias("left_rows"),
        zero_if_null(F.sum(F.when(n_matches == 0, n_rows))).alias("unmatched_rows"),
        zero_if_null(F.sum(F.when(n_matches > 1, n_rows))).alias("multiplied_rows"),
        F.count(F.when(n_matches == 0, F.col("key"))).alias("unmatched_keys"),
        zero_if_null(F.sum(n_rows * n_matches)).alias("joined_rows"),
    ]
    tables = {
        name: market[name]
        for name in {name for join in REPORT_JOINS for name in join[:2]}
    }

    def count_by_key(table: str, join_key: str, alias: str) -> DataFrame:
        return (
            tables[table]
            .groupBy(F.col(join_key).alias("key"))
            .agg(F.count("*").alias(alias))
        )

    return union_by_name(
        count_by_key(left, join_key, "rows")
        .join(count_by_key(right, join_key, "matches"), "key", "left")
        .agg(
            F.lit(left).alias("left_table"), F.lit(right).alias("right_table"), *metrics
        )
        for left, right, join_key in REPORT_JOINS
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose total payments do not match item prices plus freight, to the cent."""
    market = Marketplace(spark, source)
    due_df = item_totals(market).select(
        "order_id",
        (zero_if_null("price_cents") + zero_if_null("freight_cents")).alias("due"),
    )
    paid_df = payment_totals(market).select(
        "order_id", zero_if_null("paid_cents").alias("paid")
    )
    difference = zero_if_null("paid") - zero_if_null("due")
    finding = (
        F.when(F.col("due").isNull(), "no_items")
        .when(F.col("paid").isNull(), "no_payments")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    return (
        due_df.join(paid_df, "order_id", "full")
        .select(
            "order_id",
            amount("due").alias("amount_due"),
            amount("paid").alias("amount_paid"),
            amount(difference).alias("difference"),
            finding.alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
    )
