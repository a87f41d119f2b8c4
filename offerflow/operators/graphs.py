"""Connected components and PageRank. Both materialize every iteration to the shared directory."""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil, inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from offerflow.sources.workspace import cached, materialize

EDGES_PER_TASK = 1_000_000


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def compute_min_component_labels(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node index with the smallest index in its component, given edges from ``left`` to ``right``."""
    parent = np.arange(node_count)
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return parent


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], size: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to the node with the lowest random rank in its local component."""
    for chunk in _iter_chunks(batches, size):
        endpoints = np.concatenate(
            [chunk["source"].to_numpy(), chunk["target"].to_numpy()]
        )
        # The hash is bijective, so ranks never tie and are consistent across tasks.
        hashes = pd.util.hash_array(
            pd.util.hash_array(endpoints) + np.uint64(seed)
        ).view(np.int64)
        ranks, first_indices, codes = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        parent = compute_min_component_labels(*np.split(codes, 2), len(ranks))
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[parent], "rank": ranks[parent]}
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their ``component`` in ``labels``, leaving unmatched nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("label", column))
        .select(df.columns)
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the ``source``-``target`` edges with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into
    the lowest-ranked node known to be connected to it, which removes at least a quarter of the nodes in expectation
    for any topology. A node's edges are never collected in one task, so high-degree nodes need no skew handling.
    """
    edges = materialize(edges.select("source", "target"), "edges")
    mappings = []
    for seed in count():
        num_tasks = ceil(edges.count() / edges_per_task)
        find_roots = partial(_find_local_roots, size=edges_per_task, seed=seed)
        roots = edges.coalesce(max(num_tasks, 1)).mapInArrow(
            find_roots, "node long, root long, rank long"
        )
        mapping = materialize(
            roots.groupBy("node").agg(F.min_by("root", "rank").alias("component")),
            "merged",
        )
        mappings.append(mapping)
        # With a single chunk, no cross-chunk edges can remain.
        if num_tasks <= 1:
            break
        contracted = _relabel(_relabel(edges, "source", mapping), "target", mapping)
        edges = materialize(
            contracted.where(F.col("source") != F.col("target")).distinct(), "edges"
        )

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        labels = materialize(_relabel(previous_mapping, "component", labels), "labels")
    return labels


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return _relabel(
        df.withColumn("component", F.col("node")),
        "component",
        connected_components(edges),
    )


def _with_matrix_vector_product(
    nodes: DataFrame, edges: DataFrame, num_partitions: int, damping: float
) -> DataFrame:
    """Add ``product``: each node's ``residual`` minus the damped, weighted contributions of its neighbours' residuals."""
    contributions = nodes.select(
        F.col("node").alias("source"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        (F.col("residual") / F.col("strength")).alias("per_weight"),
    )
    flows = edges.join(
        contributions.repartition(num_partitions, "source", "slice").hint(
            "shuffle_hash"
        ),
        ["source", "slice"],
    )
    inflows = flows.select(
        F.col("target").alias("node"),
        (F.col("per_weight") * F.col("weight")).alias("inflow"),
    )
    # Carry each node's state through the same aggregation that sums its inflows.
    state_columns = [
        F.max(name).alias(name)
        for name in nodes.columns
        if name not in ("node", "product")
    ]
    product = (F.max("residual") - damping * F.sum("inflow")).alias("product")
    return (
        nodes.unionByName(inflows, allowMissingColumns=True)
        .groupBy("node")
        .agg(*state_columns, product)
    )


def page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    edges_per_task: int = EDGES_PER_TASK,
    max_steps: int = 200,
) -> DataFrame:
    """Return ``node``, ``neighbours`` and ``score`` for undirected ``links`` of ``source``, ``target`` and ``weight``.

    The linear system of an undirected graph is symmetric, so the conjugate gradient method converges in far fewer
    iterations than power iteration. The Chronopoulos and Gear (1989) variant needs one join and one sum per iteration.
    Edges are partitioned once, with high-degree nodes salted, and only node values are shuffled. The scores' L1 error
    is below ``tolerance``; an ``ArithmeticError`` is raised if they do not converge within ``max_steps``.
    """
    links = materialize(links, "links")
    edges = links.unionByName(
        links.select(
            F.col("target").alias("source"), F.col("source").alias("target"), "weight"
        )
    )
    nodes = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("neighbours"),
        F.sum("weight").alias("strength"),
        F.ceil(F.count("*") / edges_per_task).alias("slices"),
    )
    nodes = materialize(nodes, "nodes")
    node_count, edge_count = nodes.agg(F.count("*"), F.sum("neighbours")).first()
    num_partitions = max(
        ceil((edge_count or 0) / edges_per_task),
        links.sparkSession.sparkContext.defaultParallelism,
    )
    salted_edges = edges.join(
        nodes.select(F.col("node").alias("source"), "slices"), "source"
    ).select(
        "source",
        F.pmod(F.xxhash64("target"), F.col("slices")).alias("slice"),
        "target",
        "weight",
    )

    residual = F.col("residual")
    product = F.col("product")
    metrics = {
        "error": F.abs(residual),
        "norm": residual * residual / F.col("strength"),
    }
    metrics["curvature"] = product * residual / F.col("strength")
    initial_state = {
        "score": 0.0,
        "direction": 0.0,
        "effect": 0.0,
        "residual": (1 - damping) / max(node_count, 1),
    }
    nodes = nodes.withColumns(
        {name: F.lit(value) for name, value in initial_state.items()}
    )
    norm = inf
    alpha = 1.0
    with cached(
        salted_edges.repartition(num_partitions, "source", "slice")
    ) as partitioned_edges:
        for _ in range(max_steps):
            (
                observation,
                nodes_with_product,
            ) = Observation(), _with_matrix_vector_product(
                nodes, partitioned_edges, num_partitions, damping
            )
            nodes = materialize(
                nodes_with_product.observe(
                    observation, *[F.sum(metrics[name]).alias(name) for name in metrics]
                ),
                "scores",
            )
            if (observation.get["error"] or 0) < tolerance * (1 - damping):
                return nodes.select("node", "neighbours", "score")
            beta, norm = observation.get["norm"] / norm, observation.get["norm"]
            alpha = norm / (observation.get["curvature"] - beta * norm / alpha)
            direction, direction_product = residual + beta * F.col(
                "direction"
            ), product + beta * F.col("effect")
            updates = {
                "score": F.col("score") + alpha * direction,
                "residual": residual - alpha * direction_product,
            }
            nodes = nodes.withColumns(
                {"direction": direction, "effect": direction_product, **updates}
            )
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_steps} steps"
    )
