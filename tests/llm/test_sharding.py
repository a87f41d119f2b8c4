"""Tests that shards are balanced, contiguous Hilbert curve ranges that allow file pruning on every dimension."""

from collections import Counter
from datetime import date
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offerflow.llm.sharding import hilbert_index, shard_by_curve, write_shards
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records


def assert_balanced_contiguous_shards(rows, shards):
    sizes = Counter(row["shard"] for row in rows)
    assert (
        set(sizes) <= set(range(shards))
        and max(sizes.values()) - min(sizes[n] for n in range(shards)) <= 1
    )
    ordered = sorted((row["shard"], row["slot"], row["curve_index"]) for row in rows)
    assert [position[:2] for position in ordered] == [
        (n, slot) for n in range(shards) for slot in range(sizes[n])
    ]
    assert all(a[2] <= b[2] for a, b in pairwise(ordered))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    cells_df = create_partitioned_df(
        spark,
        "cell array<int>",
        [[cell] for cell in product(range(2**bits), repeat=dimensions)],
    )
    index = hilbert_index([F.col("cell")[axis] for axis in range(dimensions)], bits)
    ordered_cells = sorted(map(tuple, cells_df.select(index, "cell").collect()))
    assert [position for position, _ in ordered_cells] == list(
        range(2 ** (dimensions * bits))
    )
    assert all(
        sum(abs(x - y) for x, y in zip(a, b)) == 1
        for (_, a), (_, b) in pairwise(ordered_cells)
    )


def test_written_shards_are_clustered_on_every_dimension(spark, tmp_path):
    grid = [(32 * x + y, 2**x, f"name {y:02d}") for x in range(32) for y in range(32)]
    df = create_partitioned_df(spark, "doc_id long, length long, name string", grid)
    sharded_df = shard_by_curve(df, ["length", "name"], shards=16)
    assert_balanced_contiguous_shards(records(sharded_df), 16)
    assert_same_rows(
        shard_by_curve(df.repartition(7), ["length", "name"], shards=16),
        records(sharded_df),
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(16):
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert (
            len(shard_table),
            len(shard_table["length"].unique()),
            len(shard_table["name"].unique()),
        ) == (64, 8, 8)


@pytest.mark.parametrize("count", [3, 203])
def test_handles_nulls_ties_duplicates_and_extra_columns(spark, count):
    rows = [
        (None, None, None, generate_text("long", 20_000)),
        (1, "a", date(2024, 1, 1), ""),
        (1, "a", date(2024, 1, 1), ""),
    ]
    rows += [(n, "hot", None, None) for n in range(count - 3)]
    schema = "doc_id long, source string, day date, text string"
    df = with_conflicting_columns(
        create_partitioned_df(spark, schema, rows), "shard", "slot"
    ).withColumn("none", F.lit(None) + 1)
    sharded_df = shard_by_curve(
        df, ["source", "day", F.length("text"), "none"], shards=8
    )
    assert_balanced_contiguous_shards(records(sharded_df), 8)
    assert preserves_conflicting_columns(records(sharded_df))
    assert_same_rows(sharded_df.select("doc_id", "source", "day", "text"), rows)


def test_empty_input_returns_no_shards(spark):
    assert (
        shard_by_curve(
            create_partitioned_df(spark, "doc_id long, source string", []),
            ["source"],
            shards=8,
        ).collect()
        == []
    )
