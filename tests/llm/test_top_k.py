"""Tests that the Voronoi top-k join matches brute-force search and prunes unnecessary candidates."""

from itertools import zip_longest
from math import inf, nan

import numpy as np
import pytest

from offerflow.llm import top_k
from offerflow.llm.top_k import route_to_blocks, find_top_k_inner_products
from offerflow.llm.vectors import quantise
from tests.llm.corpus import create_partitioned_df, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip_longest(query, vector, fillvalue=0)), vec_id)
            for vec_id, vector in data
        ]
        top_matches = sorted(
            (-min(score, 2**63 - 1), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        )


def clustered(random):
    centroids = random.standard_normal((12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids.repeat(50, axis=0) + 15 * random.standard_normal((600, 8))


def tied(random):
    return random.integers(-1, 2, (600, 3))


def of_all_lengths(random):
    return random.standard_normal((600, 3)) * random.uniform(0, 500, (600, 1))


@pytest.mark.parametrize("vectors", [clustered, tied, of_all_lengths])
def test_top_k_matches_brute_force(spark, vectors, monkeypatch):
    for name, value in {
        "_BLOCKS_PER_CORE": 1,
        "_QUERIES_AT_ONCE": 4,
        "_DATA_AT_ONCE": 4,
    }.items():
        monkeypatch.setattr(top_k, name, value)
    rng = np.random.default_rng(5)
    rows = list(zip(rng.permutation(600).tolist(), vectors(rng).astype(int).tolist()))
    queries_df = create_partitioned_df(spark, SCHEMA, rows[::3])
    data_df = create_partitioned_df(spark, SCHEMA, rows)
    result_df = find_top_k_inner_products(
        queries_df, data_df, 5, pivots=90, block_components=150
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::3], rows, 5))


def test_routes_clustered_data_only_to_nearby_groups(spark):
    vectors_df = create_partitioned_df(
        spark,
        "id long, vector array<long>",
        enumerate(clustered(np.random.default_rng(6)).astype(int)),
    )
    routed_df = (
        route_to_blocks(
            vectors_df, vectors_df, wanted=6, pivots=60, block_components=400
        )
        .data.select("group", "id")
        .distinct()
    )
    assert routed_df.count() < 0.3 * 600 * routed_df.select("group").distinct().count()


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, [0, 0]),
        (3, []),
        (4, [1]),
        (5, [-1, 2, 7]),
        (6, [2**30 + 1, 1]),
        (7, [2**62, 0]),
    ]
    ignored_rows = [(None, [9, 9]), (8, None), (9, [1, None]), (1, [3, 4]), (4, [2])]
    df = with_conflicting_columns(
        create_partitioned_df(spark, SCHEMA, valid_rows + ignored_rows),
        "id",
        "vector",
        "cell",
        "score",
    )
    assert_same_rows(
        find_top_k_inner_products(df, df, 10, block_components=6),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )


def test_empty_queries_or_data_return_no_rows(spark):
    single_row_df = create_partitioned_df(spark, SCHEMA, [(1, [1])])
    empty_df = create_partitioned_df(spark, SCHEMA, [])
    assert (
        find_top_k_inner_products(single_row_df, empty_df, 3).isEmpty()
        and find_top_k_inner_products(empty_df, single_row_df, 3).isEmpty()
    )
    assert_same_rows(
        find_top_k_inner_products(single_row_df, single_row_df, 3, skip_own_id=False),
        [(1, 1, 1, 1)],
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    df = create_partitioned_df(
        spark,
        "id int, v array<float>",
        enumerate([[0.5, -0.001], [nan], [-inf], [None], None]),
    )
    assert_same_rows(
        df.select("id", quantise("v", 256)),
        enumerate([[128, -1], None, None, None, None]),
    )
