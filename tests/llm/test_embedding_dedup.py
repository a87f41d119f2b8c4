"""Test that vector clusters and link counts match a brute-force pairwise comparison."""

from math import inf, nan

import numpy as np

from offerflow.llm import embedding_dedup
from offerflow.llm.embedding_dedup import (
    cluster_near_duplicate_vectors,
    estimate_required_passes,
)
from tests.llm.corpus import (
    find_component_min_ids,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_with_similarity(vector, cosine, rng):
    unit_vector = vector / np.linalg.norm(vector)
    noise = rng.standard_normal(len(vector))
    noise -= unit_vector * (noise @ unit_vector)
    return cosine * unit_vector + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise)


def test_finds_pairs_chains_and_clusters_much_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_VECTORS_PER_BLOCK", 50)
    rng = np.random.default_rng(4)
    vectors = list(rng.standard_normal((500, 32)))
    vectors += [
        make_vector_with_similarity(vector, rng.uniform(0.92, 0.95), rng)
        for vector in vectors[2:200]
    ]
    vectors += [
        make_vector_with_similarity(vectors[0], rng.uniform(0.96, 1), rng) * 3
        for _ in range(300)
    ]
    vectors += [vectors[1]] * 40 + vectors[-20:]
    for _ in range(30):
        vectors.append(make_vector_with_similarity(vectors[-1], 0.94, rng))
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = ((unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels))[
        np.ix_(*[np.argsort(ids)] * 2)
    ]
    cluster_ids = find_component_min_ids(ids, lambda a, b: adjacency[a, b])
    df = create_partitioned_df(spark, SCHEMA, zip(ids, map(list, vectors), labels))
    assert_same_rows(
        cluster_near_duplicate_vectors(df, 0.93, "label", window=16),
        [
            (
                vec_id,
                int(adjacency[vec_id].sum()) - 1,
                cluster_ids[vec_id],
                cluster_ids[vec_id] == vec_id,
            )
            for vec_id in ids
        ],
    )


def test_finds_pairs_among_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(6)
    direction = rng.standard_normal(128)
    vectors = [make_vector_with_similarity(direction, 0.93, rng) for _ in range(500)]
    vectors += [make_vector_with_similarity(vector, 0.931, rng) for vector in vectors]
    adjacency = np.array(vectors) @ np.array(vectors).T >= 0.93
    cluster_ids = find_component_min_ids(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    df = create_partitioned_df(
        spark,
        SCHEMA,
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
    )
    assert_same_rows(
        cluster_near_duplicate_vectors(df, 0.93, "label", window=8),
        [
            (
                vec_id,
                int(adjacency[vec_id].sum()) - 1,
                cluster_ids[vec_id],
                cluster_ids[vec_id] == vec_id,
            )
            for vec_id in cluster_ids
        ],
    )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0, 0.0], 1),
    ]
    near_duplicates = [
        (5, [1e300, 0.0], 1),
        (6, [1e-300, 0.0], 1),
        (6, [1e-300, 0.0], 1),
        (None, [1.0, 0.1], 1),
    ]
    df = with_conflicting_columns(
        create_partitioned_df(spark, SCHEMA, rows + near_duplicates),
        "n_links",
        "scope",
        "vector",
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 5, row[0] == 5) for row in near_duplicates
    ]
    assert_same_rows(cluster_near_duplicate_vectors(df, 0.93, "label"), expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicate_vectors(
        create_partitioned_df(spark, SCHEMA, []), 0.9
    ).isEmpty()


def test_estimates_minimum_passes_for_target_miss_rate():
    # Two vectors 60 degrees apart agree on each hash bit with probability 2/3.
    for prefix_bits in (2, 8, 20):
        passes = estimate_required_passes(128 << prefix_bits, 256, 0.5, 1e-4)
        pass_miss_rate = 1 - (2 / 3) ** prefix_bits
        assert pass_miss_rate**passes <= 1e-4 < pass_miss_rate ** (passes - 1)
