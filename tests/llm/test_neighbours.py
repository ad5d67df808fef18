"""Tests for nearest-neighbour search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from marketlake.llm.neighbours import nearest_neighbours, product_bounds, quantise
from tests.llm.samples import table

FLOATS, DOUBLES = (
    f"vec_id BIGINT, embedding ARRAY<{dtype}>" for dtype in ("FLOAT", "DOUBLE")
)


def brute_force_neighbours(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        )
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(scored[:k], start=1)
        ]
    return sorted(results)


def generate_mixed_scale_vectors(count, dimension):
    """Generate vectors with widely varying magnitudes, some with one dominant component."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, dimension)) * rng.lognormal(0, 1, (count, 1))
    vectors[::7, 0] *= 300
    return vectors.astype(np.float32)


@pytest.mark.parametrize("columns, block_components", [(FLOATS, 2**18), (DOUBLES, 600)])
def test_search_matches_brute_force_with_ties_and_skew(
    spark, columns, block_components
):
    vectors = generate_mixed_scale_vectors(600, 12)
    vectors[::3] = vectors[14]
    rows = [(i - 300, vector) for i, vector in enumerate(vectors.tolist())]
    neighbours_df = nearest_neighbours(
        table(spark, rows[::5], columns),
        table(spark, rows, columns),
        20,
        block_components,
    )
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(
        rows[::5], rows, 20
    )


@pytest.mark.parametrize("length", [1, 64, 2_000])
def test_dot_product_bounds_are_valid_and_tight(length):
    vectors = generate_mixed_scale_vectors(200, length)
    quantised = quantise(np.arange(200), vectors)
    lower, upper = product_bounds(quantised, quantised)
    exact = vectors.astype(float) @ vectors.astype(float).T
    assert (
        quantised["codes"].dtype == np.int8
        and ((lower <= exact) & (exact <= upper)).all()
    )
    assert (
        np.median((upper - lower) / np.outer(quantised["norm"], quantised["norm"]))
        < 0.05
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, 0.0]),
        (2, [3.0, 1.0]),
        (3, [1.0]),
        (4, [2.0**-140, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    invalid_id_rows = [(2, [3.0, 1.0]), (2, [2.0, 9.0]), (None, [5.0, 5.0])]
    df = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, start=10), *invalid_id_rows],
        FLOATS,
    )
    assert sorted(nearest_neighbours(df, df).collect()) == brute_force_neighbours(
        valid_rows, valid_rows, 20
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = table(spark, [], FLOATS)
    single_df = table(spark, [(1, [1.0])], FLOATS)
    for queries_df, candidates_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert nearest_neighbours(queries_df, candidates_df).collect() == []
