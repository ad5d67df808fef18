"""Tests that compare distributed operators with brute-force implementations on skewed data."""

import itertools
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators import cooccurrence, ranking, running
from marketlake.operators.balancing import (
    collapse_duplicates,
    spread,
    expand_duplicates,
)
from marketlake.operators.components import find_connected_components
from marketlake.operators.cooccurrence import CooccurrenceGraph
from marketlake.operators.geometric_median import geometric_median
from marketlake.operators.joins import join_null_safe, lookup
from marketlake.operators.naive_bayes import predict_leave_one_out
from marketlake.operators.quantiles import exact_median, weighted_percentiles
from marketlake.operators.spatial import locate_points
from marketlake.operators.two_way_effects import fit_two_way_effects
from marketlake.session import settings
from marketlake.sources.summaries import create_summary_df
from tests.builders import to_multiset, joined_rows, collect_rows, make_square_ring


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture
def many_blocks(spark):
    """Disable AQE coalescing so small inputs span multiple partitions, as large inputs would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def sample_skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"g{rng.randrange(40)}"])


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, how):
    fact_df = create_summary_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key STRING, x INT"
    )
    lookup_df = create_summary_df(
        spark, [("a", 4), ("a", 5), (None, 6), ("c", 7)], "key STRING, y INT"
    )
    assert to_multiset(lookup(fact_df, lookup_df, "key", how)) == to_multiset(
        fact_df.join(lookup_df, "key", how)
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_summary_df(spark, [(None, 1), ("a", 2)], "key STRING, x INT")
    right_df = create_summary_df(spark, [(None, 3), ("b", 4)], "key STRING, y INT")
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert to_multiset(joined_df) == to_multiset(
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)]
    )


def test_spread_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, numPartitions=parallelism + 1)
    assert spread(df) is df
    assert spread(df.coalesce(1)).rdd.getNumPartitions() == parallelism


def test_collapse_and_expand_duplicates_round_trip(spark):
    rows = [("hot", 1)] * 25_000 + [(None, None), (None, None), ("", None)]
    collapsed_df = collapse_duplicates(
        create_summary_df(spark, rows, "key STRING, x INT").coalesce(1), "copies"
    )
    assert collapsed_df.count() == 5
    assert to_multiset(expand_duplicates(collapsed_df, "copies")) == to_multiset(rows)


def test_top_k_breaks_ties_by_ascending_key_and_sorts_null_values_last(spark):
    df = create_summary_df(
        spark, [("b", 1), ("a", None), ("c", 1), (None, 1)], "key STRING, x INT"
    )
    assert collect_rows(ranking.top_k(df, "x", 2, ["key"])) == [(None, 1), ("b", 1)]
    assert collect_rows(ranking.top_k(df, "x", 9, ["key"]))[-1] == ("a", None)


def test_pivot_fills_missing_values_and_excludes_unlisted_labels(spark):
    rows = [(1, "a.b", 2), (1, "a.b", 3), (2, "c", 4), (3, "other", 5), (3, None, 6)]
    df = create_summary_df(spark, rows, "month INT, label STRING, x INT")
    pivoted_df = ranking.pivot_fill(df, "month", "label", "x", ["a.b", "c"])
    assert pivoted_df.columns == ["month", "a.b", "c"]
    assert to_multiset(pivoted_df) == to_multiset([(1, 2.5, 0.0), (2, 0.0, 4.0)])


def test_pivot_infers_labels_from_data(spark):
    labels = ["card", "Card", "card_2", "Month", "", None]
    rows = [(1, label, i) for i, label in enumerate(labels)]
    df = create_summary_df(spark, rows, "month INT, a STRING, x INT")
    pivoted_df = ranking.pivot_fill(df, "month", "a", "x")
    assert pivoted_df.columns == [
        "month",
        "null",
        "empty",
        "Card",
        "Month_2",
        "card_2",
        "card_2_2",
    ]
    assert collect_rows(pivoted_df) == [(1, 5, 4, 1, 3, 0, 2)]


@pytest.mark.usefixtures("many_blocks")
@pytest.mark.parametrize("by", [["key"], []])
def test_block_scans_match_window_functions(spark, dice, by):
    rows = [
        (sample_skewed_key(dice), i, dice.choice([None, -7, 2, i])) for i in range(900)
    ]
    df = create_summary_df(spark, rows, "key STRING, at INT, x INT")
    ordering = running.WindowOrdering(by, ["at"])
    window = Window.partitionBy(*by).orderBy("at")
    blocks_df = ordering.split(df)

    result_df = ordering.scan(
        blocks_df,
        number=running.row_number(),
        so_far=running.running_sum("x"),
        total=running.group_sum("x"),
        highest=running.preceding_max("x"),
        following=running.next_value("at"),
    )

    assert to_multiset(result_df.drop(running.BLOCK)) == to_multiset(
        df.select(
            "*",
            F.row_number().over(window),
            F.coalesce(F.sum("x").over(window), F.lit(0)),
            F.sum("x").over(Window.partitionBy(*by)),
            F.max("x").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lead("at").over(window),
        )
    )
    assert max(to_multiset(blocks_df.select(running.BLOCK)).values()) < len(rows) / 4


@pytest.mark.usefixtures("many_blocks")
def test_exact_median(spark, dice):
    rows = [(sample_skewed_key(dice), dice.randint(-50, 50)) for _ in range(700)]
    df = create_summary_df(
        spark, [*rows, ("hot", None), ("void", None)], "key STRING, x INT"
    )
    assert to_multiset(exact_median(df, ["key"], "x")) == to_multiset(
        (key, len(xs), sum(xs), statistics.median(xs))
        for key, xs in group_by_key(rows).items()
    )


def test_weighted_percentiles_are_within_rank_error_bound(spark, dice):
    rows = [
        (
            sample_skewed_key(dice),
            int(dice.expovariate(1e-4)),
            dice.choice([1, 1, 1, 2, 40]),
        )
        for _ in range(20_000)
    ]
    df = create_summary_df(spark, rows, "key STRING, x LONG, weight LONG").repartition(
        5
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    accuracy = 400
    expanded_values = group_by_key(
        (key, x) for key, x, weight in rows for _ in range(weight)
    )

    result = collect_rows(
        weighted_percentiles(df, ["key"], "x", "weight", quantiles, accuracy)
    )

    assert len(result) == len(expanded_values)
    for key, count, *percentiles in result:
        sorted_values = np.sort(expanded_values[key])
        assert count == len(sorted_values)
        for quantile, value in zip(quantiles.values(), percentiles):
            ranks = np.flatnonzero(sorted_values == value) + 1
            assert abs(ranks - quantile * count).min() <= 2 * count / accuracy + 1


def test_connected_components_handle_long_chains_and_skewed_groups(spark, dice):
    chain = dice.sample(range(100, 200), 100)
    memberships = [
        (member, edge) for edge in range(99) for member in chain[edge : edge + 2]
    ]
    memberships += [(member, 500) for member in range(300, 400)] * 2 + [
        (7, 600),
        (7, 601),
    ]
    df = create_summary_df(spark, memberships, "member INT, club INT")
    assert dict(collect_rows(find_connected_components(df, "member", "club"))) == {
        7: 7,
        **dict.fromkeys(range(100, 200), 100),
        **dict.fromkeys(range(300, 400), 300),
    }


@pytest.mark.parametrize("small_group_size", [4, 100])
def test_cooccurrence_graph_matches_dense_adjacency_matrix(
    spark, dice, small_group_size
):
    groups = [range(0, 25), range(20, 40), range(38, 45), [60, 61], [70]]
    groups += [{0, *dice.sample(range(55), dice.randint(1, 3))} for _ in range(30)]
    memberships = [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]
    weights = np.zeros((71, 71))
    for group in groups:
        for pair in itertools.permutations(group, 2):
            weights[pair] += 1
    connected_nodes = np.flatnonzero(weights.sum(0))
    weights = weights[np.ix_(connected_nodes, connected_nodes)]
    num_nodes = len(connected_nodes)
    transition = weights / weights.sum(0)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition, np.full(num_nodes, 0.15 / num_nodes)
    )

    df = create_summary_df(spark, memberships * 2, "member INT, club INT")
    graph = CooccurrenceGraph(df, "member", "club", small_group_size)
    nodes_df = graph.nodes.join(graph.neighbour_counts(), "node").join(
        graph.page_rank(), "node"
    )
    result = nodes_df.orderBy("member").toPandas()

    assert result.member.tolist() == connected_nodes.tolist()
    assert result.neighbours.tolist() == (weights > 0).sum(0).tolist()
    assert result.score.tolist() == pytest.approx(expected, rel=1e-3)
    assert result.score.sum() == pytest.approx(1)


def test_neighbour_counts_avoid_quadratic_self_join_on_hot_key(
    spark, dice, monkeypatch
):
    def measure_max_join_size(num_members):
        hot_key_rows = [(member, -1) for member in range(num_members)]
        other_rows = [
            (m, n)
            for n in range(num_members // 65)
            for m in dice.sample(range(num_members), 65)
        ]
        graph = CooccurrenceGraph(
            create_summary_df(spark, hot_key_rows + other_rows, "m INT, club INT"),
            "m",
            "club",
        )
        with joined_rows(monkeypatch, cooccurrence) as join_sizes:
            assert {row.neighbours for row in graph.neighbour_counts().collect()} == {
                num_members - 1
            }
        return max(join_sizes)

    assert measure_max_join_size(4_000) < 2.6 * measure_max_join_size(2_000)


@pytest.mark.parametrize("piece_size", [20, 2_000])
def test_geometric_median_is_within_tolerance(spark, dice, piece_size):
    groups = {
        "one": [3 + 4j],
        "two": [0j, 1 + 1j],
        "line": [0j, 1j, 2j, 3j, 50j],
        "mean on a point": [0j, 1, 1.01, 1 + 0.01j, -3.01 - 0.01j],
        "tiny": [1e-7, 2e-7j, -1e-7, 80 + 170j],
        "hot": [
            complex(dice.gauss(-23, 0.01), dice.gauss(-46, 0.01)) for _ in range(400)
        ]
        + [0j],
    }
    points = [
        (key, z.real, z.imag)
        for key, group in groups.items()
        for z in map(complex, group)
    ]
    df = create_summary_df(spark, points, "key STRING, x DOUBLE, y DOUBLE")

    def find_min_total_distance(group):
        """Estimate the minimum sum of distances with a coarse-to-fine grid search."""
        grid = np.add.outer(np.linspace(-1, 1, 21), 1j * np.linspace(-1, 1, 21)).ravel()
        best_point = group.mean()
        for level in range(40):
            candidates = np.concatenate([best_point + grid * 200 / 2**level, group])
            total_distances = abs(candidates[:, None] - group).sum(1)
            best_point = candidates[total_distances.argmin()]
        return total_distances.min()

    result = collect_rows(geometric_median(df, "key", piece_size=piece_size))

    assert len(result) == len(groups)
    for key, count, x, y, total_distance in result:
        group = np.array(groups[key], dtype=complex)
        assert count == len(group)
        assert total_distance == pytest.approx(abs(group - complex(x, y)).sum())
        assert total_distance <= find_min_total_distance(group) * 1.005


def test_geometric_median_converges_with_floating_point_noise(spark):
    cluster = [(-23.5 + i % 3 * 4e-15, -46.6 + i // 3 * 8e-15) for i in range(5)]
    groups = {"alone": cluster, "with strays": [*cluster, (0.0, 0.0), (1.0, 1.0)]}
    points = [(key, x, y) for key, group in groups.items() for x, y in group]
    df = create_summary_df(spark, points, "key STRING, x DOUBLE, y DOUBLE")
    medians_df = geometric_median(df, "key")
    assert collect_rows(medians_df.select("x", "y")) == [pytest.approx(cluster[0])] * 2


def test_point_in_polygon_handles_holes_overlaps_and_diagonal_edges(spark, dice):
    diamond = [[20, -3], [23, 0], [20, 3], [17, 0]]
    geometries = [
        ("b", [[make_square_ring(0, 0, 10), make_square_ring(4, 4, 2)]]),
        ("a", [[make_square_ring(8, 8, 4)], [diamond]]),
        ("a", [[diamond]]),
    ]
    schema = "code STRING, polygons ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>"
    features_df = create_summary_df(spark, geometries, schema)
    points = [(dice.uniform(-2, 24), dice.uniform(-4, 13)) for _ in range(2_000)]
    points += [(20.0, 0.0), (16.0, 0.0), (2.0, 4.0)]

    def get_expected_code(x, y):
        if (8 < x < 12 and 8 < y < 12) or abs(x - 20) + abs(y) < 3:
            return "a"
        return (
            "b" if 0 < x < 10 and 0 < y < 10 and not (4 < x < 6 and 4 < y < 6) else None
        )

    points_df = create_summary_df(spark, points, "x DOUBLE, y DOUBLE")
    result_df = locate_points(points_df, "y", "x", features_df, "code")
    assert to_multiset(result_df) == to_multiset(
        (x, y, get_expected_code(x, y)) for x, y in points
    )


def test_two_way_effects_match_closed_form_ridge_solution(spark, dice):
    categories = ["a", "b", "c", None]
    observations = []
    for _ in range(600):
        seller = dice.choice([0, dice.randrange(20)])
        category = dice.choice([seller % 4, dice.randrange(4)])
        observations.append((seller, category, dice.randint(1, 2) + category))
    seller_codes, category_codes, scores = np.array(observations).T
    design = np.hstack([np.eye(20)[seller_codes], np.eye(4)[category_codes]])
    centred_scores = scores - scores.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(24), design.T @ centred_scores
    )

    rows = [
        (seller, categories[category], 1, score)
        for seller, category, score in observations
    ]
    df = create_summary_df(spark, rows, "seller INT, kind STRING, n LONG, total LONG")
    result = (
        fit_two_way_effects(df, "seller", "kind", penalty=10)
        .orderBy("seller")
        .toPandas()
    )

    assert result["count"].tolist() == np.bincount(seller_codes).tolist()
    assert result.adjusted.tolist() == pytest.approx(
        scores.mean() + effects[:20], rel=1e-6
    )


@pytest.mark.parametrize("classes_per_pass", [2, 100])
def test_naive_bayes_matches_brute_force_leave_one_out(spark, dice, classes_per_pass):
    class_means = {"a": 0, "b": 15, "c": 30, None: 15}
    rows = [
        (
            i,
            label,
            round(dice.gauss(class_means[label], 10)),
            dice.choice([None, dice.randrange(50)]),
        )
        for i, label in enumerate(dice.choices(list(class_means), k=80))
    ]
    rows += [(80, "alone", 500, 3), (81, "a", None, None)]

    def compute_joint_log_likelihood(row, label):
        class_rows = [other for other in rows if other[1] == label and other is not row]
        if not class_rows:
            return -math.inf
        score = math.log(len(class_rows))
        for feature in (2, 3):
            if row[feature] is not None:
                values = np.array(
                    [
                        other[feature]
                        for other in class_rows
                        if other[feature] is not None
                    ]
                )
                global_variance = np.var(
                    [other[feature] for other in rows if other[feature] is not None]
                )
                variance = (values.var() * len(values) + global_variance / 2) / (
                    len(values) + 0.5
                )
                score -= (
                    (row[feature] - values.mean()) ** 2 / variance + math.log(variance)
                ) / 2
        return score

    df = create_summary_df(spark, rows, "id INT, label STRING, x LONG, y LONG")
    predictions_df = predict_leave_one_out(df, "label", ["x", "y"], classes_per_pass)
    assert dict(collect_rows(predictions_df.select("id", "prediction"))) == {
        row[0]: max(
            (compute_joint_log_likelihood(row, label), label)
            for label in ("a", "b", "c", "alone")
        )[1]
        for row in rows
    }


def test_leave_one_out_predicts_null_for_only_labelled_row(spark):
    df = create_summary_df(spark, [("a", 1), (None, 2)], "label STRING, x LONG")
    assert to_multiset(predict_leave_one_out(df, "label", ["x"])) == to_multiset(
        [("a", 1, None), (None, 2, "a")]
    )
