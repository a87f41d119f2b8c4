"""Tests that source mixing meets target sizes with whole documents and shards them evenly and reproducibly."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerflow.llm.mixing import (
    audit_mix,
    measure_sources,
    mix_sources,
    compute_shard_quotas,
    allocate_target_sizes,
    word_count,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records

SCHEMA = "doc_id long, source string, words long"


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1, max_size=8)
)
def test_target_sizes_match_iterative_capping_and_redistribution(sources):
    sizes, weights = (dict(enumerate(column)) for column in zip(*sources))
    capped, expected = {}, {}
    while len(expected) < len(sizes) or any(
        expected[source] > 3 * sizes[source] for source in sizes
    ):
        capped |= {
            source: 3 * sizes[source]
            for source in expected
            if expected[source] > 3 * sizes[source]
        }
        remaining, uncapped_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        expected = {
            source: remaining * weights[source] / uncapped_weight for source in sizes
        } | capped
    assert allocate_target_sizes(sizes, weights) == pytest.approx(expected)


@given(st.lists(st.integers(0, 300), min_size=1, max_size=6), st.integers(1, 20))
def test_shard_quotas_are_exact_contiguous_and_balanced(quotas, num_shards):
    shard_quotas = [
        compute_shard_quotas(np.array(quotas), num_shards, shard, 0)
        for shard in range(num_shards)
    ]
    offsets, counts = np.array(shard_quotas).swapaxes(0, 1)
    assert counts.sum(axis=0).tolist() == quotas
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quota_has_hypergeometric_mean_and_variance():
    samples = [
        compute_shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(60, abs=0.5)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_mix_meets_targets_and_is_reproducible(spark):
    rng = random.Random(9)
    names = ["hot"] * 90_000 + ["rare"] * 300 + [None] * 900 + ["unwanted"] * 50
    docs_df = create_partitioned_df(
        spark,
        SCHEMA,
        [(n, name, int(rng.paretovariate(1.5) * 5)) for n, name in enumerate(names)],
    )
    sources = measure_sources(docs_df, "words")
    assert list(sources.sizes) == ["hot", "rare", "unwanted", None]
    epochs = {"hot": 0.03, "rare": 3, None: 1.5}
    targets = {
        source: num_epochs * sources.sizes[source]
        for source, num_epochs in epochs.items()
    }
    mixed_rows = records(mix_sources(sources, targets, shards=6))

    for source, num_epochs in epochs.items():
        source_rows = [row for row in mixed_rows if row["source"] == source]
        assert sum(row["words"] for row in source_rows) == pytest.approx(
            targets[source], abs=5
        )
        assert set(Counter(row["doc_id"] for row in source_rows).values()) <= {
            np.floor(num_epochs),
            np.ceil(num_epochs),
        }
        assert {row["shard"] for row in source_rows} == set(range(6))
    assert len(
        {
            (row["doc_id"], row["epoch"])
            for row in mixed_rows
            if row["source"] != "unwanted"
        }
    ) == len(mixed_rows)
    keys = [row["shuffle_key"] for row in mixed_rows if row["shard"] == 2]
    assert keys == sorted(keys)
    assert_same_rows(
        mix_sources(
            measure_sources(docs_df.repartition(5), "words"), targets, shards=6
        ),
        mixed_rows,
    )


def test_source_meets_target_despite_oversized_documents(spark):
    docs_df = create_partitioned_df(
        spark, SCHEMA, [(n, "a", 10**6 if n % 500 == 0 else 10) for n in range(2000)]
    )
    mixed_df = mix_sources(measure_sources(docs_df, "words"), {"a": 19_000}, shards=2)
    assert mixed_df.agg(F.sum("words")).first()[0] == 19_000


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    long_text = generate_text("long", 50_000)
    rows = [
        (1, "a", "x\x0by z\xa0z"),
        (1, "a", "x\x0by z\xa0z"),
        (None, "a", long_text),
        (2, "b", None),
        (3, "b", ""),
    ]
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, "doc_id long, source string, text string", rows),
        "shard",
    )
    sources = measure_sources(docs_df, word_count("text"))
    targets = allocate_target_sizes(sources.sizes, {"a": 1, "b": 5}, share=2)
    mixed_df = mix_sources(sources, targets, shards=4)
    assert (
        preserves_conflicting_columns(records(mixed_df))
        and mixed_df.filter(F.col("shard") < 4).count() == 6
    )
    expected_source_a = [
        (doc_id, size, 50_006, 100_012.0, 2 * size)
        for doc_id, size in [(1, 3), (1, 3), (None, 50_000)]
    ]
    assert_same_rows(
        audit_mix(sources, targets, mixed_df).drop("shards"),
        [*expected_source_a, (2, 0, 0, 0.0, 0), (3, 0, 0, 0.0, 0)],
    )


def test_empty_input_returns_empty_mix(spark):
    sources = measure_sources(create_partitioned_df(spark, SCHEMA, []), "words")
    assert audit_mix(sources, {}, mix_sources(sources, {}, shards=2)).collect() == []


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="more than 1 sources"):
        measure_sources(
            create_partitioned_df(spark, SCHEMA, [(1, "a", 1), (2, "b", 1)]),
            "words",
            max_sources=1,
        )
