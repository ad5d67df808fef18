"""Tests that evaluate models and sketches on held-out data or against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.expected import with_trusted_tables
from marketlake.models import baskets, categories, comments, orders, sellers
from marketlake.models.training import TRAINING_ENDS
from marketlake.reports.buyers import approx_category_buyers
from marketlake.reports.delivery import approx_delivery_percentiles
from marketlake.reports.geography import zip_geometric_median
from marketlake.reports.products import approx_best_selling_products
from marketlake.specs import MARKETPLACE_TABLES, ORDER_TIMESTAMP_COLUMNS
from marketlake.tables import Marketplace
from tests.builders import to_multiset, build_source, records, collect_rows
from tests.comparison import open_export

PURCHASES_SQL = """
    SELECT customer_unique_id AS buyer_id, category, order_purchase_timestamp AS bought_at
    FROM trusted_orders JOIN trusted_customers USING (customer_id)
    JOIN categorised_items USING (order_id)
    WHERE trim(customer_unique_id, ' ') <> '' AND order_purchase_timestamp IS NOT NULL
"""


def query_trusted_tables(export, query):
    return (
        open_export(export).sql(with_trusted_tables(query)).to_arrow_table().to_pandas()
    )


def area_under_roc(scores, is_positive):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    u_statistic = scores.rank()[is_positive].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def load_trusted_tables(spark, export):
    return {
        spec.name: Marketplace(spark, export)[spec.name] for spec in MARKETPLACE_TABLES
    }


class TestNegativeReviewRisk:
    def test_beats_base_rate_and_matches_delivery_days_auc(self, spark, large_export):
        actuals = query_trusted_tables(
            large_export,
            """SELECT order_id, purchased_at, delivery_days, min(review_score) <= 2 AS negative
            FROM single_orders JOIN trusted_reviews USING (order_id)
            WHERE delivery_days >= 0 AND review_score IS NOT NULL GROUP BY ALL""",
        )
        is_train = actuals.purchased_at < TRAINING_ENDS
        result = orders.predict_negative_review(spark, large_export).toPandas()
        holdout = actuals[~is_train].merge(result, validate="one_to_one")

        assert len(holdout) == len(result) == (~is_train).sum()
        assert (holdout.is_negative == holdout.negative).all()
        baseline_auc = area_under_roc(holdout.delivery_days, holdout.negative)
        assert (
            area_under_roc(holdout.probability, holdout.negative) >= baseline_auc - 0.02
        )
        baseline_brier = (
            (actuals.negative[is_train].mean() - holdout.negative) ** 2
        ).mean()
        assert ((holdout.probability - holdout.negative) ** 2).mean() < baseline_brier

    def test_no_leakage_from_holdout_reviews(self, spark, small_export):
        tables = load_trusted_tables(spark, small_export)
        before = dict(
            collect_rows(
                orders.predict_negative_review(spark, tables).drop("is_negative")
            )
        )
        score = F.col("review_score")
        tables["order_reviews"] = tables["order_reviews"].withColumn(
            "review_score",
            F.when(F.col("order_id").isin(*before), 6 - score).otherwise(score),
        )
        after = dict(
            collect_rows(
                orders.predict_negative_review(spark, tables).drop("is_negative")
            )
        )
        assert after == pytest.approx(before)


class TestDeliveryDays:
    def test_beats_training_median_baseline(self, spark, large_export):
        actuals = query_trusted_tables(
            large_export, "FROM single_orders WHERE delivery_days >= 0"
        )
        is_train = actuals.purchased_at < TRAINING_ENDS
        result = orders.predict_delivery_days(spark, large_export).toPandas()

        assert len(actuals[~is_train].merge(result)) == len(result) == (~is_train).sum()
        assert (result.predicted_days >= 0).all()
        train_median = actuals.delivery_days[is_train].median()
        baseline_mae = (result.delivery_days - train_median).abs().mean()
        assert (
            result.delivery_days - result.predicted_days
        ).abs().mean() <= 0.9 * baseline_mae

    def test_no_leakage_from_post_purchase_timestamps(self, spark, small_export):
        tables = load_trusted_tables(spark, small_export)
        before = dict(
            collect_rows(
                orders.predict_delivery_days(spark, tables).drop("delivery_days")
            )
        )
        delay = F.make_interval(days=F.col("order_id").isin(*before).cast("int") * 9)
        delayed_columns = {
            name: F.col(name) + delay for name in ORDER_TIMESTAMP_COLUMNS[1:-1]
        }
        tables["orders"] = tables["orders"].withColumns(delayed_columns)
        after = dict(
            collect_rows(
                orders.predict_delivery_days(spark, tables).drop("delivery_days")
            )
        )
        assert after == pytest.approx(before)


class TestForecast:
    @pytest.mark.parametrize(
        "strays", [[], ["1970-01", "2000-10", "2000-11", "9999-12-31"]]
    )
    def test_beats_seasonal_naive_baseline(self, spark, large_export, strays):
        counts = query_trusted_tables(large_export, "FROM monthly_orders").set_index(
            ["category", "year_month"]
        )
        (order_id,) = query_trusted_tables(
            large_export, "SELECT min(order_id) AS id FROM categorised_items"
        ).id
        columns = "order_id customer_id order_purchase_timestamp"
        outlier_source = build_source(
            spark, orders=records(columns, *((order_id, "c", ts) for ts in strays))
        )
        tables = load_trusted_tables(spark, large_export)
        tables["orders"] = tables["orders"].union(
            Marketplace(spark, outlier_source)["orders"]
        )
        result = categories.forecast_category_orders(spark, tables).toPandas()
        assert result.category.notna().all()

        def get_order_counts(months):
            return [
                counts.total_orders.get(key, 0) for key in zip(result.category, months)
            ]

        assert set(result.year_month) == {"2018-10", "2018-11", "2018-12"}
        assert result.actual_orders.tolist() == get_order_counts(result.year_month)
        prior_year_counts = get_order_counts(
            result.year_month.str.replace("2018", "2017")
        )
        naive_error = (result.actual_orders - prior_year_counts).abs().sum()
        assert (
            result.actual_orders - result.forecast_orders
        ).abs().sum() <= 0.9 * naive_error

    def test_no_leakage_from_forecast_horizon(self, spark, small_export):
        tables = load_trusted_tables(spark, small_export)
        train_df = tables["orders"].where("order_purchase_timestamp < '2018-10-01'")
        before, after = (
            {
                row[:2]: row[3]
                for row in collect_rows(
                    categories.forecast_category_orders(spark, source)
                )
            }
            for source in (tables, tables | {"orders": train_df})
        )
        assert before and after == pytest.approx(before)


def test_category_imputation_beats_majority_class_baseline(spark, large_export):
    result = categories.fill_missing_categories(spark, large_export).toPandas()
    labelled = result.dropna(subset="known_category")
    expected = query_trusted_tables(
        large_export,
        """SELECT product_id, min(product_category_name)
            FILTER (trim(product_category_name, ' ') <> '') AS known_category
        FROM trusted_products GROUP BY ALL""",
    )
    assert (
        len(result.merge(expected, validate="one_to_one"))
        == len(result)
        == len(expected)
    )
    assert set(result.predicted_category) <= set(labelled.known_category)
    baseline_accuracy = labelled.known_category.value_counts(normalize=True).max()
    assert (labelled.known_category == labelled.predicted_category).mean() >= min(
        2 * baseline_accuracy, 0.5
    )


def test_text_classifier_detects_negative_reviews(spark, large_export):
    result = comments.classify_review_text(spark, large_export).toPandas()
    holdout = query_trusted_tables(
        large_export,
        f"""SELECT review_id, order_id, review_score <= 2 AS is_negative FROM trusted_reviews
        WHERE trim(review_comment_message, ' ') <> ''
        AND (review_score IS NULL OR (review_creation_date < '{TRAINING_ENDS}') IS NOT TRUE)""",
    )
    assert to_multiset(result[holdout.columns].itertuples(False)) == to_multiset(
        holdout.itertuples(False)
    )
    labelled = result.dropna(subset="is_negative")
    assert len(labelled) < len(result) and result.probability.between(0, 1).all()
    assert (
        area_under_roc(labelled.probability, labelled.is_negative.astype(bool)) >= 0.8
    )


def test_text_classifier_ignores_case_and_holdout_labels(spark, medium_export):
    reviews_df = Marketplace(spark, medium_export)["order_reviews"]
    score = F.col("review_score")
    is_train = F.col("review_creation_date") < TRAINING_ENDS
    column_updates = {
        "review_score": F.when(is_train, score).otherwise(6 - score),
        "review_comment_message": F.upper("review_comment_message"),
    }
    before, after = (
        comments.classify_review_text(spark, {"order_reviews": df})
        .sort("review_id", "order_id", "probability")
        .toPandas()
        for df in (reviews_df, reviews_df.withColumns(column_updates))
    )
    assert before.is_negative.tolist() != after.is_negative.tolist()
    assert after.probability.tolist() == pytest.approx(before.probability.tolist())


def test_recovers_known_complaint_topics_per_category(spark):
    # The review comments are synthetic test data.
    complaints = {
        "glass": "the Broken cracked pieces",
        "sofas": "the late slow courier",
    }
    reviews = [("r", order_id, 1, text) for order_id, text in complaints.items()] * 40
    source = build_source(
        spark,
        order_reviews=records(
            "review_id order_id review_score review_comment_message",
            *reviews,
            *[("r", "sofas", 1, text) for text in ("?!", "the thing")] * 5,
            *[("r", "glass", 5, "the good fine thing")] * 80,
        ),
        order_items=records("order_id product_id", *zip(complaints, complaints)),
        products=records(
            "product_id product_category_name", *zip(complaints, complaints)
        ),
        category_translation=records(
            "product_category_name product_category_name_english",
            *zip(complaints, complaints),
        ),
    )

    topics = comments.complaint_topics(spark, source, words_shown=3).toPandas()

    top_topics = topics.loc[topics.groupby("category").weight.idxmax()]
    assert dict(
        zip(top_topics.category, top_topics.top_words.str.split().map(set))
    ) == {
        "glass": {"broken", "cracked", "pieces"},
        "sofas": {"late", "slow", "courier"},
    }
    assert topics.groupby("category").weight.sum().tolist() == pytest.approx([1, 1])
    unassigned = topics[topics.topic.isna()][
        ["category", "top_words", "complaints", "weight"]
    ]
    assert unassigned.values.tolist() == [["sofas", None, 50, 0.2]]


def test_frequent_itemsets_include_all_multi_item_subsets_of_large_basket(spark):
    names = [f"category {i}" for i in range(12)]
    source = build_source(
        spark,
        order_items=records(
            "order_id product_id", *((order_id, "p") for order_id in "abcde")
        ),
        products=records(
            "product_id product_category_name", *(("p", name) for name in names)
        ),
        category_translation=records(
            "product_category_name product_category_name_english", *zip(names, names)
        ),
    )
    assert baskets.frequent_category_sets(spark, source).count() == 2**12 - 12 - 1


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_export):
    purchases = query_trusted_tables(large_export, PURCHASES_SQL).dropna()
    train, holdout = (
        split for _, split in purchases.groupby(purchases.bought_at >= TRAINING_ENDS)
    )
    repeat_purchases = holdout[holdout.buyer_id.isin(train.buyer_id)]
    top_categories = train.groupby("category").buyer_id.nunique().nlargest(3).index

    result = baskets.recommend_categories(spark, large_export).toPandas()

    assert len(result) == 3 * train.buyer_id.nunique()
    assert (result.groupby("buyer_id")[["position", "category"]].nunique() == 3).all(
        axis=None
    )
    assert set(result.category) <= set(train.category)
    hits = result.merge(repeat_purchases).buyer_id.nunique()
    assert (
        hits
        > repeat_purchases.buyer_id[
            repeat_purchases.category.isin(top_categories)
        ].nunique()
    )


@pytest.mark.parametrize("export", ["medium_export", "large_export"])
def test_seller_segments_have_low_within_cluster_variance(spark, request, export):
    export = request.getfixturevalue(export)
    expected = query_trusted_tables(
        export,
        """WITH scores AS (
            SELECT seller_id, avg(review_score) AS avg_review_score
            FROM (SELECT DISTINCT seller_id, order_id FROM trusted_items)
            JOIN trusted_reviews USING (order_id) GROUP BY ALL)
        SELECT seller_id, count(DISTINCT order_id) AS total_orders,
            avg(price_cents) / 100 AS avg_price, avg_review_score
        FROM trusted_items JOIN scores USING (seller_id)
        WHERE trim(seller_id, ' ') <> '' AND avg_review_score IS NOT NULL
        GROUP BY ALL HAVING avg_price > 0 ORDER BY seller_id""",
    )
    result = sellers.segment_sellers(spark, export).sort("seller_id").toPandas()
    for column in expected:
        assert result[column].tolist() == pytest.approx(expected[column].tolist())

    features = [
        np.log(expected.total_orders),
        np.log(expected.avg_price),
        expected.avg_review_score,
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std() for feature in features]
    )
    centroids = np.array(
        [points[result.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)

    assert set(result.segment) == set(range(5))
    assert (squared_distances.argmin(1) == result.segment).mean() >= 0.95
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize(("prices", "segments"), [((5, 5, 5), 1), ((5, 5, 9), 2)])
def test_sellers_with_identical_features_share_segment(spark, prices, segments):
    items = [("o", "p", f"s{i}", price) for i, price in enumerate(prices)]
    source = build_source(
        spark,
        order_items=records("order_id product_id seller_id price", *items),
        order_reviews=records("review_id order_id review_score", ("r", "o", 4)),
    )
    assert (
        sellers.segment_sellers(spark, source).toPandas().segment.nunique() == segments
    )


def test_adjusted_ratings_match_closed_form_ridge_solution(spark, awkward_export):
    reviews = query_trusted_tables(
        awkward_export,
        """SELECT DISTINCT review_id, order_id, review_score, seller_id, category
        FROM trusted_reviews JOIN categorised_items USING (order_id)
        WHERE review_score IS NOT NULL AND trim(seller_id, ' ') <> ''""",
    )
    seller_codes, seller_ids = reviews.seller_id.factorize()
    category_codes, names = reviews.category.factorize(use_na_sentinel=False)
    design = np.hstack(
        [np.eye(len(seller_ids))[seller_codes], np.eye(len(names))[category_codes]]
    )
    mean = reviews.review_score.mean()
    penalty = 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ (reviews.review_score - mean)
    )

    result = sellers.adjusted_seller_ratings(spark, awkward_export).toPandas()

    result = result.set_index("seller_id").loc[seller_ids]
    assert result.observations.tolist() == np.bincount(seller_codes).tolist()
    seller_means = reviews.review_score.groupby(seller_codes).mean()
    assert result.raw_score.tolist() == pytest.approx(seller_means.tolist())
    assert result.adjusted_score.tolist() == pytest.approx(
        mean + effects[: len(seller_ids)]
    )


def test_copurchase_rank_matches_closed_form_pagerank(spark, medium_export):
    edges = query_trusted_tables(
        medium_export,
        """SELECT a.product_id, b.product_id AS other, count(DISTINCT order_id) AS weight
        FROM trusted_items AS a JOIN trusted_items AS b USING (order_id)
        WHERE a.product_id <> b.product_id GROUP BY ALL""",
    )
    weights = edges.pivot(index="product_id", columns="other", values="weight").fillna(
        0
    )
    num_nodes = len(weights)
    transition = (weights / weights.sum()).to_numpy()
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition, np.full(num_nodes, 0.15 / num_nodes)
    )

    result = (
        baskets.product_copurchase_rank(spark, medium_export)
        .sort("product_id")
        .toPandas()
    )

    assert result.product_id.tolist() == weights.index.tolist()
    assert result.neighbours.tolist() == (weights > 0).sum().tolist()
    assert result.score.tolist() == pytest.approx(expected, rel=1e-3)


def test_geometric_median_is_no_worse_than_medoid(spark, medium_export):
    points = query_trusted_tables(
        medium_export,
        """SELECT DISTINCT zip_prefix, lat, lng FROM trusted_geolocation
        WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180""",
    )
    points_by_prefix = dict(
        list((points.lat + 1j * points.lng).groupby(points.zip_prefix))
    )
    result = collect_rows(zip_geometric_median(spark, medium_export))

    assert len(result) == len(points_by_prefix)
    for prefix, count, lat, lng, total_distance in result:
        group = points_by_prefix[prefix].to_numpy()
        assert (count, total_distance) == pytest.approx(
            (len(group), abs(group - complex(lat, lng)).sum())
        )
        assert total_distance <= 1.005 * abs(group[:, None] - group).sum(1).min()


def test_finds_all_heavy_hitters_when_products_exceed_sketch_capacity(spark):
    # Ten products each account for exactly 1% of units sold; the other 90,000 sell once each.
    product_expr = "string(if(id % 10 = 0, -1 - id DIV 10 % 10, id)) AS product_id"
    items_df = spark.range(0, 100_000, 1, 20).selectExpr(
        "'o' AS order_id", product_expr
    )
    result_df = approx_best_selling_products(
        spark, {"order_items": items_df}, one_in=100
    )
    assert to_multiset(result_df) == to_multiset(
        (str(-i), 1_000, 100_000) for i in range(1, 11)
    )


def test_sketches_estimate_distinct_buyers(spark, large_export):
    expected = query_trusted_tables(
        large_export,
        f"""SELECT category, period, count(DISTINCT buyer_id) AS exact FROM (
            SELECT *, unnest([strftime(bought_at, '%Y-%m'), strftime(bought_at, '%Y'), 'all'])
                AS period
            FROM ({PURCHASES_SQL})) GROUP BY ALL""",
    )
    counts = (
        approx_category_buyers(spark, large_export)
        .toPandas()
        .merge(expected, how="outer")
    )
    assert (
        (counts.buyers - counts.exact).abs() <= np.maximum(0.05 * counts.exact, 2)
    ).all()


@pytest.mark.parametrize("export", ["awkward_export", "large_export"])
def test_delivery_percentiles_are_within_rank_error_bound(spark, request, export):
    export = request.getfixturevalue(export)
    durations = query_trusted_tables(
        export,
        """SELECT customer_state, list(micros // 1000000 ORDER BY micros) AS seconds
        FROM timed_orders JOIN trusted_customers USING (customer_id)
        WHERE micros >= 0 GROUP BY ALL""",
    )
    durations = dict(zip(durations.customer_state, durations.seconds))
    result = collect_rows(approx_delivery_percentiles(spark, export))

    assert {row[0]: row[1] for row in result} == {
        state: len(x) for state, x in durations.items()
    }
    for state, count, *percentiles in result:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            ranks = np.flatnonzero(durations[state] == value) + 1
            assert abs(ranks - quantile * count).min() <= count / 200 + 1
