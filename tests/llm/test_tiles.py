"""Tests that tiles are bounded in size and cover each pair with an unsettled member exactly once."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offerflow.llm.tiles import Tile, compare_open, balanced_load
from tests.llm.corpus import create_partitioned_df
from tests.support import records


def test_compares_each_pair_once_unless_both_members_are_settled(spark):
    def list_pairs(tile):
        left, right = tile.pairs(np.ones((len(tile.left), len(tile.right)), bool))
        nodes = tile.rows["node"]
        return pa.table(
            {
                "a": nodes.take(left),
                "b": nodes.take(right),
                "held": np.full(len(left), len(nodes)),
            }
        )

    members = [(0, node, node % 8 > 0) for node in range(200)] + [
        (500, node, True) for node in range(500, 550)
    ]
    members_df = create_partitioned_df(
        spark, "group long, node long, settled boolean", members
    )
    actual = records(
        compare_open(members_df, F.lit(0.1), list_pairs, "a long, b long, held long")
    )
    expected = [
        (a, b) for a, b in combinations(range(200), 2) if a % 8 == 0 or b % 8 == 0
    ]
    assert sorted(tuple(sorted((row["a"], row["b"]))) for row in actual) == expected
    assert max(row["held"] for row in actual) < 40


@pytest.mark.parametrize("items", [0, 30, 10_000])
def test_overlaps_returns_intersection_sizes(items):
    rng = random.Random(items)
    sets = [[], *(rng.sample(range(items), rng.randint(0, items)) for _ in range(11))]
    items_column = pa.chunked_array([sets[:4], sets[4:]], pa.list_(pa.int64()))
    tile = Tile(pa.table({"items": items_column}), np.arange(5), np.arange(5, 12))
    assert tile.overlaps("items").tolist() == [
        [len({*left} & {*right}) for right in sets[5:]] for left in sets[:5]
    ]


@pytest.mark.parametrize(
    ("per_task", "per_block"), [(0, 64), (100, 100), (10_000, 512)]
)
def test_block_size_is_rows_per_task_clamped_to_bounds(spark, per_task, per_block):
    members_df = spark.range(
        per_task * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    assert (
        spark.range(1).select(balanced_load(members_df, 512)).first()[0]
        == 1 / per_block
    )
