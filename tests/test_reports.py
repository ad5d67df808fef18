"""Report tests on datasets small enough to compute the expected results by hand.

These catch bugs that a job and its equivalent SQL query have in common.
"""

import pytest

from marketlake.plans.dashboard import pivot_top_categories
from marketlake.reports import (
    categories,
    delivery,
    orders,
    overview,
    payments,
    reputation,
    reviews,
    sellers,
)
from marketlake.reports.geography import delivery_by_distance
from marketlake.tables import Marketplace
from tests.builders import (
    to_multiset,
    joined_rows,
    build_source,
    records,
    collect_rows,
    utc,
)

ORDER_COLUMNS = "order_id customer_id order_status order_purchase_timestamp order_delivered_customer_date"
ITEM_COLUMNS = "order_id product_id seller_id price"
REVIEW_COLUMNS = "review_id order_id review_score"
ANSWERED_REVIEW_COLUMNS = f"{REVIEW_COLUMNS} review_answer_timestamp"

SAMPLE_TABLES = {
    "orders": records(
        ORDER_COLUMNS,
        ("o1", "c1", "delivered", "2018-01-01 23:00:00", "2018-01-05 01:00:00"),
        ("o2", "c1", "delivered", "2018-01-10 10:00:00", "2018-02-09 12:00:00"),
        ("o3", "c2", "delivered", "2018-02-01 08:00:00", "2018-03-04 07:00:00"),
        ("o4", "c2", "shipped", "2018-02-15 09:00:00", None),
        ("o5", "c3", "delivered", "2018-03-03 12:00:00", "2018-03-02 00:00:00"),
    ),
    "customers": records(
        "customer_id customer_state", ("c1", "SP"), ("c2", "RJ"), ("c3", "MG")
    ),
    "sellers": records(
        "seller_id seller_city seller_state",
        ("s1", "santos", "SP"),
        ("s2", "niteroi", "RJ"),
    ),
    "products": records(
        "product_id product_category_name",
        ("p1", "livros"),
        ("p2", "brinquedos"),
        ("p3", "outros"),
        ("p4", None),
    ),
    "category_translation": records(
        "product_category_name product_category_name_english",
        ("livros", "books"),
        ("brinquedos", "toys"),
    ),
    "order_items": records(
        ITEM_COLUMNS,
        ("o1", "p1", "s1", 10),
        ("o1", "p1", "s1", 10),
        ("o1", "p2", "s2", 80),
        ("o2", "p1", "s1", 50),
        ("o3", "p2", "s2", 200),
        ("o4", "p3", "s1", 30),
        ("o5", "p4", "s2", 20),
    ),
    "order_payments": records(
        "order_id payment_type payment_value",
        ("o1", "card", 70),
        ("o1", "voucher", 30),
        ("o2", "card", 50),
        ("o3", "card", 200),
        ("o4", "slip", 30),
        ("o5", "voucher", 20),
    ),
    "order_reviews": records(
        REVIEW_COLUMNS,
        ("r1", "o1", 5),
        ("r2", "o2", 2),
        ("r3", "o2", 4),
        ("r4", "o3", 1),
        ("r5", "o4", 3),
    ),
}


@pytest.fixture
def run(spark):
    """Return a function that runs a report on the sample tables, with optional table overrides."""

    def run_report(report, tables=None, **kwargs):
        return collect_rows(
            report(
                spark, build_source(spark, **SAMPLE_TABLES | (tables or {})), **kwargs
            )
        )

    return run_report


def delivered(*order_ids):
    return records(
        ORDER_COLUMNS,
        *((order_id, "c1", "delivered", "2018", "2018") for order_id in order_ids),
    )


def test_ticket_by_state_averages_individual_payments(run):
    assert run(payments.ticket_by_state) == [
        ("RJ", 200, 1),
        ("SP", 50, 2),
        ("MG", 20, 1),
    ]


def test_ticket_by_state_all_orders_includes_shipped_orders(run):
    assert run(payments.ticket_by_state_all_orders)[0] == ("RJ", 115, 2)


def test_order_ticket_sums_split_payments(run):
    assert ("SP", 2, 75, 75) in run(payments.order_ticket_by_state)


def test_payment_methods(run):
    assert run(payments.payment_methods) == [
        ("card", 3, 106.67, 320),
        ("voucher", 2, 25, 50),
        ("slip", 1, 30, 30),
    ]


def test_half_cent_rounds_away_from_zero(run):
    payment_rows = [
        ("o", "in", 1.0),
        ("o", "in", 1.01),
        ("o", "out", -1.0),
        ("o", "out", -1.01),
    ]
    tables = {
        "order_payments": records("order_id payment_type payment_value", *payment_rows)
    }
    assert [row[2] for row in run(payments.payment_methods, tables)] == [1.01, -1.01]


def test_review_counts_once_per_item(run):
    rates = run(reviews.negative_reviews_by_category, min_reviews=1)
    assert rates == [("toys", 2, 1, 50), ("books", 4, 1, 25)]
    assert run(reviews.rating_by_category) == [("books", 4, 4), ("toys", 3, 2)]


def test_negative_rate_requires_thirty_reviews_per_category(run):
    items = records(
        ITEM_COLUMNS, *[("o1", "p1", "s1", 1)] * 29, *[("o1", "p2", "s1", 1)] * 30
    )
    assert run(reviews.negative_reviews_by_category, {"order_items": items}) == [
        ("toys", 30, 0, 0)
    ]


def test_unscored_and_orphaned_reviews_count_only_toward_negative_rate(run):
    tables = {
        "order_items": records(ITEM_COLUMNS, ("lost", "p1", "s1", 1)),
        "order_reviews": records(
            REVIEW_COLUMNS, ("a", "lost", 2), ("b", "lost", 3), ("c", "lost", None)
        ),
    }
    rates = run(reviews.negative_reviews_by_category, tables, min_reviews=1)
    assert rates == [("books", 3, 1, 33.33)]
    assert run(reviews.rating_by_category, tables) == []


def test_latest_review_breaks_ties_by_id_then_score(run):
    answers = [("a", 5, None), ("c", 5, "2018"), ("b", None, "2018"), ("b", 1, "2018")]
    tables = {
        "order_reviews": records(
            ANSWERED_REVIEW_COLUMNS,
            *((review_id, "o", *rest) for review_id, *rest in answers),
        )
    }
    assert run(reviews.latest_review_per_order, tables) == [
        ("o", "b", 1, utc(2018, 1, 1), 4)
    ]


def test_delivery_buckets_use_calendar_days_and_drop_negative_durations(run):
    assert run(delivery.delivery_vs_score) == [
        ("4-7 days", 1, 5, 4, 4),
        ("15-30 days", 2, 3, 30, 30),
        ("30+ days", 1, 1, 31, 31),
    ]


def test_delivery_time_by_state_uses_elapsed_days_and_keeps_negative_durations(run):
    assert run(delivery.delivery_time_by_state) == [
        ("RJ", 30, 1),
        ("SP", 16.5, 2),
        ("MG", -1, 1),
    ]


def test_correlation_is_null_for_constant_scores(run):
    tables = {"order_reviews": records(REVIEW_COLUMNS, ("a", "o1", 3), ("b", "o2", 3))}
    assert run(delivery.delivery_score_correlation, tables) == [(2, None)]


def test_second_review_doubles_order_revenue_in_top_sellers_but_not_scorecard(run):
    assert run(sellers.top_sellers, min_orders=1) == [
        ("s2", "niteroi", "RJ", 280, 2, 3),
        ("s1", "santos", "SP", 120, 2, 4),
    ]
    assert {row[0]: row[3] for row in run(sellers.seller_scorecard)} == {
        "s1": 70,
        "s2": 300,
    }


def test_top_sellers_requires_fifty_distinct_orders(run):
    order_ids = [f"o{n}" for n in range(50)]
    orders_by_seller = {"few": order_ids[1:], "enough": order_ids, "bulk": ["o0"] * 50}
    tables = {
        "orders": delivered(*order_ids),
        "order_reviews": records(
            REVIEW_COLUMNS, *(("r", order_id, 5) for order_id in order_ids)
        ),
        "order_items": records(
            ITEM_COLUMNS,
            *((o, "p1", s, 1) for s, ids in orders_by_seller.items() for o in ids),
        ),
        "sellers": [{"seller_id": seller_id} for seller_id in orders_by_seller],
    }
    assert run(sellers.top_sellers, tables) == [("enough", None, None, 50, 50, 5)]


def test_pareto_frontier_keeps_tied_sellers(run):
    metrics = {
        "rich": (9, 2),
        "twin": (5, 4),
        "same": (5, 4),
        "poorer": (4, 4),
        "worse": (9, 1),
    }
    tables = {
        "orders": delivered(*metrics),
        "order_items": records(
            ITEM_COLUMNS, *((s, "p1", s, price) for s, (price, _) in metrics.items())
        ),
        "order_reviews": records(
            REVIEW_COLUMNS, *(("r", s, score) for s, (_, score) in metrics.items())
        ),
    }
    frontier = run(sellers.seller_revenue_rating_frontier, tables, min_orders=1)
    assert {row[0] for row in frontier} == {"rich", "twin", "same"}


def test_rating_at_purchase_uses_strictly_earlier_reviews_and_inclusive_90_day_window(
    run,
):
    scores_by_time = {
        "2018-01-01": 5,
        "2017-12-31 23:59:59": 1,
        "2018-04-01": 2,
        "soon": 2,
    }
    tables = {
        "orders": records(ORDER_COLUMNS, ("o2", "c1", None, "2018-04-01", None)),
        "order_reviews": records(
            ANSWERED_REVIEW_COLUMNS,
            *(("r", "o1", score, ts) for ts, score in scores_by_time.items()),
        ),
    }
    ratings = run(reputation.seller_rating_at_purchase, tables)
    assert ratings == [("o2", "s1", utc(2018, 4, 1), 2, 3, 1, 5)]


def test_category_reports_count_monthly_orders_and_total_units(run):
    assert run(categories.monthly_category_orders) == [
        ("2018-01", "books", 2),
        ("2018-01", "toys", 1),
        ("2018-02", "toys", 1),
    ]
    assert run(categories.best_selling_categories) == [("books", 3), ("toys", 2)]


def test_trend_has_zeros_for_months_without_orders_and_nulls_for_unused_ranks(run):
    assert run(categories.top_category_trend, n=3) == [
        ("2018-01", "books", "toys", None, 2, 1, None),
        ("2018-02", "books", "toys", None, 0, 1, None),
    ]


def test_pivot_columns_are_named_after_categories(spark):
    pivot_df = pivot_top_categories(
        categories.monthly_category_orders(spark, build_source(spark, **SAMPLE_TABLES))
    )
    assert pivot_df.columns == ["year_month", "books", "toys"]
    assert collect_rows(pivot_df) == [("2018-01", 2, 1), ("2018-02", 0, 1)]


def test_recurring_status_starts_new_validity_period(run):
    day1, day2, day3, day4 = (utc(2018, 1, day) for day in (1, 2, 3, 4))
    versions = [(9, day1, "a"), (2, day2, "x"), (3, day2, None), (1, day3, None)]
    versions += [(4, day4, "a")] * 2
    updates = records(
        "update_id extracted_at order_status order_id customer_id",
        *((*version, "o", "c") for version in versions),
    )
    assert to_multiset(
        run(orders.order_status_history, {"order_updates": updates})
    ) == to_multiset(
        [
            ("o", 1, "a", day1, day2, False),
            ("o", 2, None, day2, day4, False),
            ("o", 3, "a", day4, None, True),
        ]
    )


def test_duplicates_multiply_counts_without_join_explosion(run):
    """Naive joins would produce 6.25e14 rows for this input."""
    duplicated_tables = ("orders", "order_items", "order_reviews", "products")
    tables = {name: SAMPLE_TABLES[name][:1] * 5_000 for name in duplicated_tables}
    assert run(reviews.rating_by_category, tables) == [("books", 5, 5_000**4)]


def test_revenue_multiplied_by_duplicates_does_not_overflow(run):
    tables = {
        name: SAMPLE_TABLES[name][:1] * 30_000 for name in ("orders", "order_reviews")
    }
    tables["order_items"] = records(ITEM_COLUMNS, ("o1", "p1", "s1", 10_000)) * 30_000
    (seller,) = run(sellers.top_sellers, tables, min_orders=1)
    assert seller[3:] == pytest.approx((10_000 * 30_000**3, 1, 5))


def test_customer_with_many_zip_prefixes_does_not_cause_join_explosion(run):
    ids = [str(number) for number in range(20_000)]
    geolocation_columns = "geolocation_zip_code_prefix geolocation_lat geolocation_lng"
    tables = {
        "orders": delivered(*ids),
        "order_items": records(
            ITEM_COLUMNS, *((order_id, "p1", "s1", 1) for order_id in ids)
        ),
        "customers": records(
            "customer_id customer_zip_code_prefix", *(("c1", prefix) for prefix in ids)
        ),
        "sellers": records("seller_id seller_zip_code_prefix", ("s1", "0")),
        "geolocation": records(
            geolocation_columns, *((prefix, int(prefix) / 20_000, 0) for prefix in ids)
        ),
    }
    half_degree_km = pytest.approx(55.595, abs=0.001)
    assert run(delivery_by_distance, tables) == [
        (0, 20_000**2, half_degree_km, 0, None)
    ]


def test_payment_pivot_counts_every_payment(spark, awkward_export):
    payments_df = Marketplace(spark, awkward_export)["order_payments"]
    pivot_rows = collect_rows(
        overview.installments_by_payment_type(spark, awkward_export)
    )
    counts = to_multiset(payments_df.select("payment_installments", "payment_type"))
    methods = sorted(
        {method for _, method in counts},
        key=lambda method: (method is not None, method),
    )
    assert to_multiset(pivot_rows) == to_multiset(
        {(n, *(counts[n, method] for method in methods)) for n, _ in counts}
    )


def test_seller_rating_joins_scale_linearly_with_skewed_seller_and_high_fanout_orders(
    spark, monkeypatch
):
    def get_max_join_size(num_orders):
        order_times = [
            (f"o{n}", f"2018-01-01 00:{n // 60:02}:{n % 60:02}")
            for n in range(num_orders)
        ]
        high_fanout_ids = [order_id for order_id, _ in order_times[::10]]
        item_rows = [(order_id, "p", "busy") for order_id, _ in order_times]
        item_rows += [
            (order_id, "p", f"{order_id}-{n}")
            for order_id in high_fanout_ids
            for n in range(5)
        ]
        review_rows = [
            ("r", order_id, 5, ts)
            for order_id in high_fanout_ids
            for _, ts in order_times[:5]
        ]
        source = build_source(
            spark,
            orders=records(
                ORDER_COLUMNS,
                *((order_id, "c", None, ts, None) for order_id, ts in order_times),
            ),
            order_items=records("order_id product_id seller_id", *item_rows),
            order_reviews=records(ANSWERED_REVIEW_COLUMNS, *review_rows),
        )
        with joined_rows(monkeypatch, reputation) as join_sizes:
            ratings_df = reputation.seller_rating_at_purchase(spark, source, crowd=4)
        assert max(row.prior_reviews for row in ratings_df.collect()) == len(
            review_rows
        )
        return max(join_sizes)

    assert get_max_join_size(400) <= 2 * get_max_join_size(200)
