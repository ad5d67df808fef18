"""Reports defined as SQL queries that reference the trusted tables by name."""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.csv_text import BYTE_ORDER_MARK
from marketlake.functions.text import quoted
from marketlake.operators.joins import union_by_name
from marketlake.sources import storage
from marketlake.specs import SPECS
from marketlake.tables import Marketplace, Source

# Maps each standard report to its (label, value, row total, sort) columns.
SQL_REPORTS = {
    "best_selling_categories": (
        "categoria",
        "total_ventas",
        "total_ventas",
        "total_ventas",
    ),
    "ticket_by_state_all_orders": (
        "estado",
        "ticket_promedio",
        "total_ordenes",
        "ticket_promedio",
    ),
    "rating_by_category": (
        "categoria",
        "calificacion_promedio",
        "total_reviews",
        "calificacion_promedio",
    ),
    "delivery_time_by_state": (
        "estado",
        "dias_promedio_entrega",
        "total_ordenes",
        "dias_promedio_entrega",
    ),
    "payment_methods": (
        "metodo_pago",
        "valor_total",
        "total_transacciones",
        "total_transacciones",
    ),
}

_COMMENT_PATTERN = r"--[^\n]*+|(?>/\*.*?\*/)"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*+'|"(?:\\.|[^"\\])*+"|`[^`]*+`"""
_TRAILING_SEMICOLON_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN}|{_COMMENT_PATTERN})|;(?:[\s;]|{_COMMENT_PATTERN})*+\Z",
    re.DOTALL,
)


def query_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], sql: str
) -> DataFrame:
    """Run a single SQL query with `tables` exposed as named CTEs.

    The names are scoped to this query, so the session's views and tables are unaffected.
    The SQL may contain a byte-order mark, comments and a trailing semicolon.
    """
    query = _TRAILING_SEMICOLON_PATTERN.sub(r"\1", sql.removeprefix(BYTE_ORDER_MARK))
    if not tables:
        return spark.sql(query)
    bindings = {f"t{i}": df for i, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, bindings)
    )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **bindings)


def _get_referenced_tables(market: Marketplace, sql: str) -> dict[str, DataFrame]:
    tokens = set(re.findall(r"\w+", sql.lower()))
    return {
        table: market.whole(table)
        for table in SPECS
        if table in tokens and table in market
    }


def run_sql(spark: SparkSession, source: Source, sql: str) -> DataFrame:
    """Run a query against the trusted tables of a source."""
    return query_tables(
        spark, _get_referenced_tables(Marketplace(spark, source), sql), sql
    )


def run_sql_file(spark: SparkSession, source: Source, path: str) -> DataFrame:
    """Run a query from a file on the local filesystem or an object store."""
    return run_sql(spark, source, storage.read_text(spark, path))


def read_bundled_sql(report: str) -> str:
    return (resources.files(__package__) / "sql" / f"{report}.sql").read_text(
        encoding="utf-8"
    )


def order_status_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count order rows by customer state and status to show where orders stall or are cancelled."""
    return run_sql(spark, source, read_bundled_sql("order_status_by_state"))


def run_sql_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Union the five standard reports into a common schema, ranking rows within each report."""
    queries = {report: read_bundled_sql(report) for report in SQL_REPORTS}
    tables = _get_referenced_tables(
        Marketplace(spark, source), "\n".join(queries.values())
    )
    combined_df = union_by_name(
        query_tables(spark, tables, queries[report]).select(
            F.lit(report).alias("report"),
            F.col(label_col).alias("label"),
            F.col(value_col).cast("double").alias("value"),
            F.col(total_col).alias("row_total"),
            F.col(sort_col).cast("double").alias("ranked_by"),
        )
        for report, (label_col, value_col, total_col, sort_col) in SQL_REPORTS.items()
    )
    rank_window = Window.partitionBy("report").orderBy(F.desc("ranked_by"), "label")
    position = F.row_number().over(rank_window).alias("position")
    return combined_df.select("report", position, "label", "value", "row_total")
