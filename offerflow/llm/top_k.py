"""Exact maximum inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra dimension maps all vectors onto a sphere, where maximum inner product equals minimum distance. Queries and
data are then assigned to their nearest pivot. Using per-cell statistics, the triangle inequality bounds the distance
from a cell's queries to their nearest neighbours, which determines the data each group of neighbouring cells needs.
Only that data is shuffled to the group, which is processed in bounded-size blocks using the same bounds per cell.

Pruning works well on clustered data. When the bounds exclude nothing, as with uniformly distributed
high-dimensional vectors, each query block is compared with all the data.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from offerflow.llm.arrays import to_padded_matrix
from offerflow.llm.columns import with_struct_fields
from offerflow.llm.vectors import is_finite, normalize_rows
from offerflow.operators.ranking import top_n_per_group
from offerflow.operators.shuffles import repartition_for_explode
from offerflow.sources.tables import create_small_dataframe
from offerflow.sources.workspace import materialize

# The routing table from data cells to groups is broadcast, and has at most MAX_PIVOTS ** 2 rows.
MAX_PIVOTS = 1024

_PLACED = ["id", "cell", "distance"]
_BLOCKS_PER_CORE = 4
_QUERIES_AT_ONCE, _DATA_AT_ONCE = 128, 4096
# Tolerance that exceeds the accumulated rounding error of the distances in a bound.
_SLACK = 1e-5


@dataclass(frozen=True)
class VoronoiCells:
    """Rows with their ``cell`` and ``distance`` to its pivot, plus the row count and radius of each cell."""

    rows: DataFrame
    counts: np.ndarray
    radii: np.ndarray


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(squared_distances.clip(0))


def _project_to_unit_sphere(
    vectors: pa.Array | pa.ChunkedArray, width: int, radius: float | None
) -> np.ndarray:
    """Project data, scaled by its bounding ``radius``, onto the unit sphere, or queries (no radius) onto its equator."""
    matrix = to_padded_matrix(vectors, width)
    if radius is None:
        return np.column_stack([normalize_rows(matrix), np.zeros(len(matrix))])
    scaled = matrix / radius
    return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))])


def _assign_cells(
    rows: DataFrame, pivots: np.ndarray, radius: float | None
) -> VoronoiCells:
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(
            _project_to_unit_sphere(vectors, pivots.shape[1] - 1, radius), pivots
        )
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
        )

    deduplicated = rows.groupBy("id").agg(
        F.slice(F.min("vector"), 1, pivots.shape[1] - 1).alias("vector")
    )
    assignment = F.arrow_udf(find_nearest_pivot, "cell long, distance double")("vector")
    assigned = materialize(with_struct_fields(deduplicated, assignment), "cells")
    counts = np.zeros(len(pivots), np.int64)
    radii = np.full(len(pivots), -inf)
    for cell, count, max_distance in (
        assigned.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, max_distance
    return VoronoiCells(assigned, counts, radii)


def _group_neighbouring_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, capacity: int
) -> list[list[int]]:
    """Greedily group non-empty query cells, adding those nearest to a seed cell up to ``capacity`` queries."""
    remaining, groups = np.flatnonzero(counts), []
    while len(remaining):
        by_distance = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        size = max(
            np.searchsorted(np.cumsum(counts[by_distance]), capacity, "right"), 1
        )
        groups.append(by_distance[:size].tolist())
        remaining = by_distance[size:][::-1]
    return groups


def _compute_pruning_bounds(
    queries: VoronoiCells, data: VoronoiCells, pivot_distances: np.ndarray, wanted: int
) -> np.ndarray:
    """Return, per query cell and data cell, the minimum distance from its pivot for a vector to be a candidate."""
    nearest_to_pivot = top_n_per_group(
        data.rows.select("cell", "distance"), ["cell"], ["distance"], wanted
    ).toArrow()
    if len(nearest_to_pivot) < wanted:
        return np.zeros_like(pivot_distances)
    radii = queries.radii.clip(0)[:, None]
    upper_bounds = (
        pivot_distances[:, nearest_to_pivot["cell"].to_numpy()]
        + nearest_to_pivot["distance"].to_numpy()
    )
    search_radii = radii + np.partition(upper_bounds, wanted - 1)[:, wanted - 1, None]
    return (pivot_distances - radii - search_radii - _SLACK).clip(0)


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute exact inner products in the fastest dtype that can hold them, clipped to the int64 range."""
    left = queries.astype(float)
    right = data.astype(float)
    bound = np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    if bound < 2**52:
        return (left @ right.T).astype(np.int64)
    if bound < 2**62:
        return queries @ data.T
    return (
        (queries.astype(object) @ data.T.astype(object))
        .clip(-(2**63), 2**63 - 1)
        .astype(np.int64)
    )


def _top_k_mask(scores: np.ndarray, wanted: int) -> np.ndarray:
    """Return a mask of the ``wanted`` highest scores in each row, breaking ties by lowest column index."""
    wanted = min(wanted, scores.shape[1])
    kth_score = np.partition(scores, -wanted)[:, -wanted, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    return is_above | (
        is_tied
        & (is_tied.cumsum(axis=1) <= wanted - is_above.sum(axis=1, keepdims=True))
    )


def _top_k_in_block(
    queries: pa.Table, data: pa.Table, least: np.ndarray, width: int, wanted: int
) -> pa.Table:
    data = data.sort_by("id")
    results = [np.empty((3, 0), np.int64)]
    data_matrix, (ids, cells, distances) = to_padded_matrix(data["vector"], width), map(
        np.asarray, data.select(_PLACED).columns
    )
    for batch in (
        queries.sort_by("cell").to_batches(_QUERIES_AT_ONCE) if len(queries) else ()
    ):
        candidate_indices = np.flatnonzero(
            distances >= least[batch["cell"].unique()].min(axis=0)[cells]
        )
        query_matrix, (top_ids, top_scores) = to_padded_matrix(
            batch["vector"], width
        ), np.empty((2, len(batch), 0), np.int64)
        for start in range(0, len(candidate_indices), _DATA_AT_ONCE):
            chunk = candidate_indices[start : start + _DATA_AT_ONCE]
            scores = np.hstack(
                [top_scores, _inner_products(query_matrix, data_matrix[chunk])]
            )
            candidate_ids = np.hstack([top_ids, np.tile(ids[chunk], (len(batch), 1))])
            is_top_k = _top_k_mask(scores, wanted)
            top_ids = candidate_ids[is_top_k].reshape(len(batch), -1)
            top_scores = scores[is_top_k].reshape(len(batch), -1)
        results.append(
            [
                np.repeat(batch["id"], top_scores.shape[1]),
                top_ids.ravel(),
                top_scores.ravel(),
            ]
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


@dataclass(frozen=True)
class RoutedBlocks:
    """Queries and data replicated to their blocks, the ``_compute_pruning_bounds`` result and the vector dimension."""

    queries: DataFrame
    data: DataFrame
    least: np.ndarray
    width: int


def route_to_blocks(
    queries: DataFrame, data: DataFrame, wanted: int, pivots: int, block_components: int
) -> RoutedBlocks:
    """Route queries and their top-``wanted`` candidates to the same blocks. Both inputs need ``id`` and ``vector``."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    width, max_squared_norm = data.agg(
        F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    width = width or 1
    radius = sqrt(max_squared_norm or 1)
    sample = data.orderBy(F.xxhash64("id"), "vector").limit(pivots).toArrow()["vector"]
    pivot_points = (
        _project_to_unit_sphere(sample, width, radius)
        if len(sample)
        else np.zeros((1, width + 1))
    )
    query_cells = _assign_cells(queries, pivot_points, None)
    data_cells = _assign_cells(data, pivot_points, radius)

    pivot_distances = _pairwise_distances(pivot_points, pivot_points)
    rows_per_block = max(block_components // width, 1)
    pruning_bounds = _compute_pruning_bounds(
        query_cells, data_cells, pivot_distances, wanted
    )
    groups = _group_neighbouring_cells(
        pivot_distances, query_cells.counts, rows_per_block
    )
    query_routes, data_routes = [], []
    for group, cells in enumerate(groups):
        min_distances = pruning_bounds[cells].min(axis=0)
        candidate_cells = np.flatnonzero(min_distances <= data_cells.radii).tolist()
        cores_per_group = ceil(
            data.sparkSession.sparkContext.defaultParallelism / len(groups)
        )
        num_query_blocks = ceil(query_cells.counts[cells].sum() / rows_per_block)
        num_data_blocks = max(
            ceil(data_cells.counts[candidate_cells].sum() / rows_per_block),
            _BLOCKS_PER_CORE * cores_per_group,
        )
        query_routes += [
            (cell, group, 0.0, num_query_blocks, num_data_blocks) for cell in cells
        ]
        data_routes += [
            (cell, group, min_distances[cell], num_data_blocks, num_query_blocks)
            for cell in candidate_cells
        ]

    def apply_routes(
        cells: VoronoiCells,
        routes: list[tuple],
        own_block_col: str,
        other_block_col: str,
    ) -> DataFrame:
        schema = StructType.fromDDL(
            "cell long, group int, beyond double, own_blocks long, other_blocks long"
        )
        joined = cells.rows.join(
            F.broadcast(create_small_dataframe(data.sparkSession, routes, schema)),
            "cell",
        )
        own_block = F.pmod(F.hash("id"), F.col("own_blocks")).alias(own_block_col)
        other_block = F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias(
            other_block_col
        )
        return joined.filter(F.col("distance") >= F.col("beyond")).select(
            "group", own_block, other_block, *_PLACED, "vector"
        )

    routed_queries = apply_routes(
        query_cells, query_routes, "query_block", "data_block"
    )
    return RoutedBlocks(
        routed_queries,
        apply_routes(data_cells, data_routes, "data_block", "query_block"),
        pruning_bounds,
        width,
    )


def find_top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = True,
    pivots: int = 256,
    block_components: int = 1 << 22,
) -> DataFrame:
    """Return the ``k`` rows of ``data`` with the highest inner product per query, or all rows if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``embedding``; see ``vectors.quantise``. The result has ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``, with ties broken by the smaller id. ``pivots`` data vectors are
    sampled by hash, and a task holds about ``block_components`` values per side. Neither setting affects the result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the vector that sorts
    first. Shorter vectors are zero-padded, and scores are clipped to the range of a long. If either input is empty,
    so is the result. Other columns are ignored.
    """
    if k < 1 or not 1 <= pivots <= MAX_PIVOTS:
        raise ValueError(f"k must be positive, and pivots from 1 to {MAX_PIVOTS}")

    def select_valid_vectors(rows: DataFrame) -> DataFrame:
        if not isinstance(rows.schema["embedding"].dataType.elementType, IntegralType):
            raise TypeError("embeddings must be quantised to whole numbers")
        vector = F.col("embedding").cast("array<long>").alias("vector")
        vectors = rows.select(F.col("vec_id").cast("long").alias("id"), vector)
        return vectors.filter(F.col("id").isNotNull() & is_finite("vector"))

    num_neighbours = k + skip_own_id
    block_keys = ["group", "query_block", "data_block"]
    routed = route_to_blocks(
        select_valid_vectors(queries),
        select_valid_vectors(data),
        num_neighbours,
        pivots,
        block_components,
    )
    query_blocks, data_blocks = (
        repartition_for_explode(df, *block_keys).groupBy(*block_keys)
        for df in (routed.queries, routed.data)
    )
    search_block = partial(
        _top_k_in_block, least=routed.least, width=routed.width, wanted=num_neighbours
    )
    candidates = query_blocks.cogroup(data_blocks).applyInArrow(
        lambda left, right: search_block(left, right),
        "query_id long, vec_id long, score long",
    )
    is_eligible = (F.col("query_id") != F.col("vec_id")) | F.lit(not skip_own_id)
    ranked = top_n_per_group(
        candidates.filter(is_eligible), ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
