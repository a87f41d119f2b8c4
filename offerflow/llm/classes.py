"""Duplicate clustering: exact duplicates collapse into one graph node, and edges connect nodes into components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.operators.graphs import (
    connected_components,
    compute_min_component_labels,
)
from offerflow.operators.shuffles import join_skewed
from offerflow.sources.workspace import materialize

EDGE_SCHEMA = "source long, target long"


def collapse_exact_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Assign one ``node`` id per non-null ``digest``, with its row count (``copies``) and minimum owner (``first``)."""
    nodes = (
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("owner").alias("first"),
            F.count("*").alias("copies"),
            *[F.any_value(c).alias(c) for c in columns]
        )
    )
    # The generated ids are nondeterministic, so materialize them immediately to prevent recomputation.
    return materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def build_spanning_edges(
    nodes: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce row index pairs to a spanning forest with the same connected components, as ``EDGE_SCHEMA`` rows."""
    roots = compute_min_component_labels(left, right, len(nodes))
    non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {
            "source": nodes.take(non_root_indices),
            "target": nodes.take(roots[non_root_indices]),
        }
    )


def label_duplicate_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its component's node id (``group``) and minimum owner (``first_of_class``)."""
    members = connected_components(edges).join(nodes.select("node", "first"), "node")
    min_owners = members.groupBy("component").agg(
        F.min("first").alias("first_of_class")
    )
    labeled_df = join_skewed(members, min_owners, ["component"])
    return labeled_df.select(
        "node", F.col("component").alias("group"), "first_of_class"
    )
