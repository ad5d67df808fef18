"""Compare every job expressible in SQL with a DuckDB reference using plain joins and windows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlake import registry
from marketlake.concurrency import MAX_CONCURRENT_JOBS
from marketlake.expected import expected_sql
from marketlake.session import settings
from tests.comparison import assert_matches_sql, open_export

REPORTS_WITH_EXPECTED_SQL = [
    name for name, job in registry.reports().items() if expected_sql(job)
]

# Wall-clock times, paths and file sizes, which the reference SQL cannot reproduce.
NONDETERMINISTIC_COLUMNS = {
    "clean_and_publish": ("path", "time_s"),
    "file_manifest": ("loaded_at",),
    "stamped_customers": ("ingested_at",),
    "trusted_order_reviews": ("ingested_at",),
    "trusted_orders": ("ingested_at",),
    "zone_ingest": ("path", "size_kb"),
}
ORDERED_REPORTS = {
    "best_selling_categories",
    "customers_by_city",
    "delivery_time_by_state",
    "delivery_vs_score",
    "monthly_category_orders",
    "monthly_orders_preview",
    "negative_reviews_by_category",
    "payment_methods",
    "rating_by_category",
    "ticket_by_state",
    "ticket_by_state_all_orders",
    "top_sellers",
}


def check(spark, name, export, **parameters):
    job = registry.reports()[name]
    assert_matches_sql(
        job(spark, export, **parameters),
        open_export(export),
        expected_sql(job),
        unstated=NONDETERMINISTIC_COLUMNS.get(name, ()),
        ordered=name in ORDERED_REPORTS,
    )


def check_selected_jobs(request, spark, export):
    """Check the jobs selected in this test run concurrently, which is 3x faster than serially."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {name: pool.submit(check, spark, name, export) for name in job_names}


@pytest.fixture(scope="module")
def typical_checks(request, spark, medium_export):
    return check_selected_jobs(request, spark, medium_export)


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_export):
    conf_overrides = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf_overrides):
        return check_selected_jobs(request, spark, awkward_export)


@pytest.mark.parametrize("name", REPORTS_WITH_EXPECTED_SQL)
def test_matches_sql_on_typical_export(typical_checks, name):
    typical_checks[name].result()


@pytest.mark.parametrize("name", REPORTS_WITH_EXPECTED_SQL)
def test_matches_sql_on_edge_cases_in_non_utc_session_without_auto_broadcast(
    awkward_checks, name
):
    awkward_checks[name].result()


def test_seller_ratings_match_sql_with_low_skew_threshold(spark, awkward_export):
    check(spark, "seller_rating_at_purchase", awkward_export, crowd=2)
