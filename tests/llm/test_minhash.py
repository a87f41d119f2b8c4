"""Tests that MinHash clusters match a brute-force pairwise comparison of full shingle sets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerflow.llm import minhash as module
from offerflow.llm.minhash import (
    MinHashConfig,
    signature_distance,
    drop_near_duplicates,
    cluster_near_duplicates,
    compute_sketches,
)
from offerflow.llm.tiles import compare_open
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    find_component_min_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def brute_force_dedup(texts, size):
    shingles = {doc_id: shingle_set(text, size) for doc_id, text in texts.items()}
    min_ids = find_component_min_ids(
        shingles,
        lambda a, b: 100 * len(shingles[a] & shingles[b])
        >= 80 * len(shingles[a] | shingles[b])
        > 0,
    )
    return [
        (doc_id, len(shingles[doc_id]), min_ids[doc_id], doc_id == min_ids[doc_id])
        for doc_id in texts
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng.random(), 1)
    return " ".join(words)


def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "_SIGNATURES_PER_BLOCK", 40)
    monkeypatch.setattr(module, "_SETS_PER_BLOCK", 25)
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text("crowd", 120), rng.randint(0, 5), rng)
        for _ in range(300)
    ]
    texts += [
        f"{generate_text('shared', 70)} {generate_text(seed, 25)}" for seed in range(60)
    ]
    texts += [
        apply_random_edits(generate_text(pair, 150), rng.randint(1, 3), rng)
        for pair in range(100, 160)
        for _ in range(2)
    ]
    chain = generate_text("chain", 600).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 500, 8)]
    texts = dict(zip(rng.sample(range(10_000), len(texts)), texts))

    expected = brute_force_dedup(texts, 4)
    assert 150 < sum(is_representative for *_, is_representative in expected) < 400
    assert_same_rows(
        cluster_near_duplicates(
            documents(spark, texts.items()), MinHashConfig(shingle_words=4)
        ),
        expected,
    )


def test_inclusive_threshold_and_edge_case_texts(spark):
    words = generate_text("edge", 103).split()
    long_text = generate_text("long", 200_000)
    texts = {
        1: " ".join(words),
        2: " ".join(words[:83]),
        3: " ".join(words[-82:]),
        4: None,
        5: None,
        6: "",
        7: " \t\n",
        8: "One two",
        9: "one\x0b\x0cTWO ",
        10: "one\xa0two",
        11: "É",
        12: "é",
        13: "a a a a a a a",
        14: "a a a a",
        15: long_text,
        2**63 - 1: f"{long_text} and more",
    }
    expected = brute_force_dedup(texts, 4)
    assert [row[2] for row in expected] == [
        1,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        12,
        13,
        13,
        15,
        15,
    ]
    assert_same_rows(
        cluster_near_duplicates(
            documents(spark, texts.items()), MinHashConfig(shingle_words=4)
        ),
        expected,
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 80) for seed in "abc")
    rows = [(3, first), (3, first), (None, first), (5, f"{first} more")]
    rows += [(3, second), (None, third), (7, None), (8, None)]
    deduplicated = records(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(deduplicated) == 5 and preserves_conflicting_columns(deduplicated)
    assert {(row["doc_id"], row["text"]) for row in deduplicated} == {
        rows[0],
        *rows[4:],
    }


def test_identical_rows_are_deduplicated_before_tiling(spark, monkeypatch):
    max_copies = []

    def compare_open_spy(members_df, *args):
        max_copies.append(
            members_df.groupBy("group", "node").count().agg(F.max("count")).first()[0]
        )
        return compare_open(members_df, *args)

    monkeypatch.setattr(module, "compare_open", compare_open_spy)
    texts = {
        doc_id: f"{generate_text('shared', 100)} {generate_text(doc_id, 15)}"
        for doc_id in range(4)
    }
    clusters_df = cluster_near_duplicates(documents(spark, [*texts.items()] * 300))
    assert_same_rows(clusters_df, brute_force_dedup(texts, 5) * 300)
    assert max_copies == [1, 1]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(spark, bits):
    config = MinHashConfig(shingle_words=1, bits=bits)
    rows = [
        (2 * n + side, f"{generate_text(n, 100)} {generate_text((n, side), 50)}")
        for n in range(60)
        for side in (0, 1)
    ]
    by_pair = compute_sketches(documents(spark, rows), config).groupBy(
        F.shiftright("owner.doc_id", 1)
    )
    distances = by_pair.agg(
        signature_distance(F.min("signature"), F.max("signature"), config).alias("n")
    ).toArrow()["n"]
    assert np.mean(config.estimate(distances.to_numpy())) == pytest.approx(
        0.5, abs=0.03
    )


def test_lsh_bands_meet_target_miss_rate():
    for threshold in (0.5, 0.8, 0.95):
        config = MinHashConfig(threshold=threshold)
        assert (1 - threshold**config.band_size) ** config.bands <= config.miss_rate
