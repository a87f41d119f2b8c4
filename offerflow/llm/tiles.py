"""Pairwise comparison within groups of any size, without materializing the pairs.

Each member has a ``node``, and its ``group`` is the node of its leader. Members are first compared with the leader
only, which resolves a large set of near-duplicates in linear time. Only unresolved members are compared with all
the others. This runs block against block, in bounded-size tiles that are distributed across the cluster and return
a few rows per member. The comparison is exhaustive, so a group costs its size times its unresolved member count.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.llm.arrays import list_lengths
from offerflow.operators.shuffles import repartition_for_explode, join_skewed
from offerflow.sources.workspace import materialize

_MAX_CHUNK_ITEMS = 4096
# Below this block size, tile setup takes longer than the comparison itself.
_MIN_BLOCK_SIZE = 64


@dataclass(frozen=True)
class Tile:
    """A subset of a group's members and the row indices of two blocks to compare, which may be the same block."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the unique pairs selected by a left-by-right boolean mask."""
        left, right = np.nonzero(mask & (self.left[:, None] < self.right))
        return self.left[left], self.right[right]

    def overlaps(self, set_col: str) -> np.ndarray:
        """Return a left-by-right matrix of ``set_col`` intersection sizes, valid for pairs of different rows."""
        codes, _ = pd.factorize(pc.list_flatten(self.rows[set_col]).to_numpy())
        row_indices = np.repeat(
            np.arange(len(self.rows)), list_lengths(self.rows[set_col])
        )
        # An item that appears in only one row is in no intersection, so it needs no matrix column.
        is_shared = np.bincount(codes)[codes] > 1
        row_indices, (col_indices, shared_items) = row_indices[is_shared], pd.factorize(
            codes[is_shared]
        )
        counts = np.zeros((len(self.left), len(self.right)), np.int64)
        for start in range(0, len(shared_items), _MAX_CHUNK_ITEMS):
            incidence = np.zeros(
                (len(self.rows), min(len(shared_items) - start, _MAX_CHUNK_ITEMS)),
                np.float32,
            )
            in_chunk = (col_indices >= start) & (col_indices < start + _MAX_CHUNK_ITEMS)
            incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
            counts += (incidence[self.left] @ incidence[self.right].T).astype(np.int64)
        return counts


def with_leader(members: DataFrame, value_col: str) -> DataFrame:
    """Add a ``leader`` column with the ``value_col`` of each member's group leader."""
    leaders = (
        members.where(F.col("node") == F.col("group"))
        .groupBy("group")
        .agg(F.any_value(value_col).alias("leader"))
    )
    return join_skewed(members, leaders, ["group"])


def compare_with_leader(
    members: DataFrame, value_col: str, predicate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add a ``settled`` column by applying ``predicate`` to the ``value_col`` of each member and its leader."""
    compared = with_leader(members, value_col).withColumn(
        "settled", predicate(F.col(value_col), F.col("leader"))
    )
    return materialize(compared.drop("leader"), "members")


def balanced_load(members: DataFrame, max_block_size: int) -> Column:
    """Return the per-member ``load`` for blocks capped at ``max_block_size`` and at one task's share of members.

    With many tasks and few members, full-size blocks would concentrate a large group's work in a few tasks.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.lit(
        1 / min(max(members.count() / num_partitions, _MIN_BLOCK_SIZE), max_block_size)
    )


def compare_open(
    members: DataFrame,
    load: Column,
    compare: Callable[[Tile], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Run ``compare`` on tiles that cover each pair in a group once, skipping pairs where both are ``settled``.

    ``load`` is the fraction of a block's capacity that a member uses.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.least(load, F.lit(1.0))).otherwise(0)))

    def compare_blocks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        left, right = (
            np.flatnonzero(table["block"].to_numpy() == block.as_py())
            for block in key[1:]
        )
        return compare(Tile(table, left, right))

    is_settled = F.col("settled")
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    block_counts = members.groupBy("group").agg(
        count_blocks(~is_settled).alias("open_blocks"),
        count_blocks(is_settled).alias("settled_blocks"),
    )
    # A group's open (unresolved) blocks are numbered first and pair with all blocks; settled ones pair only with them.
    node_hash = F.xxhash64("node")
    block = F.when(
        is_settled, open_blocks + F.pmod(node_hash, settled_blocks)
    ).otherwise(F.pmod(node_hash, open_blocks))
    last_partner = open_blocks + F.when(is_settled, 0).otherwise(settled_blocks) - 1
    replicated = (
        join_skewed(members, block_counts.where(open_blocks > 0), ["group"])
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    tile_keys = ["group", "low", "high"]
    return (
        repartition_for_explode(replicated, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_blocks, output_schema)
    )
