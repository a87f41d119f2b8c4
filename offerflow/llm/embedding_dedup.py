"""Near-duplicate vector detection using sorted random-hyperplane LSH keys (Charikar, 2002).

Each pass hashes a vector to a 64-bit key, with one sign bit per random hyperplane. Similar vectors tend to share a
long key prefix, so they end up close together when sorted by key. Each vector is compared with a sliding window of
the vectors that follow it, and the verified pairs from all passes are merged into connected components.

When many vectors point in a similar direction, a prefix bucket can exceed the window size. These oversized buckets
are compared exhaustively, so the probability of missing a pair is independent of the other vectors' distribution.

A window cannot cover every edge in a large cluster. Those edges all fall within one component, however, so they are
counted exactly per component afterwards, without materializing the edge list.
"""

from collections.abc import Callable
from math import acos, ceil, cos, log, log1p, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.functions.columns import ColumnOrName, as_column
from offerflow.functions.identity import fingerprint
from offerflow.llm.arrays import to_list_array, to_padded_matrix
from offerflow.llm.classes import (
    EDGE_SCHEMA,
    collapse_exact_duplicates,
    label_duplicate_clusters,
    build_spanning_edges,
)
from offerflow.llm.documents import id_sort_key
from offerflow.llm.tiles import Tile, compare_with_leader, compare_open
from offerflow.llm.vectors import is_finite, normalize_rows
from offerflow.operators.graphs import connected_components
from offerflow.operators.ranking import add_row_number
from offerflow.operators.shuffles import (
    repartition_for_explode,
    join_skewed,
    disable_broadcast,
)
from offerflow.sources.workspace import materialize

_CODE_WORDS = 4
# A matching pair's Hamming distance exceeds its mean by this many standard deviations with probability below 1e-8.
_DEVIATIONS = 6
_WINDOWS_PER_SEGMENT = 8
_VECTORS_PER_BLOCK = 1024
# Tolerance larger than the floating-point error of a cosine similarity.
_SLACK = 1e-9


def estimate_required_passes(
    num_vectors: int, window: int, threshold: float, miss_rate: float
) -> int:
    """Estimate the passes needed to reach ``miss_rate`` for a pair at the threshold, given uniformly spread vectors.

    A pass finds the pair if their common key prefix is long enough that only half a window of vectors shares it.
    """
    if num_vectors <= window:
        return 1
    recall_per_pass = (1 - acos(threshold) / pi) ** log2(2 * num_vectors / window)
    return ceil(log(miss_rate) / log1p(-recall_per_pass))


def _prefix_bits(num_vectors: int, window: int) -> int:
    """Return the prefix length at which a bucket of uniformly spread vectors fills at most half a window."""
    return ceil(log2(2 * num_vectors / window))


def _compute_lsh_keys(nodes: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Compute each ``node``'s LSH ``keys``, one per pass, and a ``code`` signature from additional hyperplanes."""
    n_words = _CODE_WORDS + num_passes

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        matrix = normalize_rows(to_padded_matrix(vectors))
        # Coefficients are generated row by row, so each dimension gets the same ones regardless of batch padding.
        planes = (
            np.random.default_rng([seed, word]).standard_normal((matrix.shape[1], 64))
            for word in range(n_words)
        )
        bits = np.hstack(
            [np.packbits(matrix @ normals > 0, axis=1) for normals in planes]
        ).view(">i8")
        return to_list_array(
            bits.astype(np.int64).ravel(), np.arange(len(bits) + 1) * n_words
        )

    hashed = nodes.select(
        "node",
        "scope",
        F.arrow_udf(hash_vectors, "array<long>")("vector").alias("bits"),
    )
    signature = F.slice("bits", 1, _CODE_WORDS)
    keys = F.slice("bits", _CODE_WORDS + 1, num_passes)
    return materialize(
        hashed.select("node", "scope", signature.alias("code"), keys.alias("keys")),
        "keys",
    )


def _scan_segments(
    entries: DataFrame, window: int, scan: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``scan`` to segments of entries sorted by ``place``. Segments overlap so that no window is truncated."""
    length = window * _WINDOWS_PER_SEGMENT
    segment_ids = F.sequence(
        F.floor((F.col("place") - window) / length), F.floor(F.col("place") / length)
    )
    grouped = repartition_for_explode(
        entries.withColumn("segment", F.explode(segment_ids)), "segment"
    ).groupBy("segment")
    return grouped.applyInArrow(
        lambda segment: scan(segment.sort_by("place")), schema
    ).distinct()


def _find_window_pairs(
    segment: pa.Table, matrix: np.ndarray, window: int, least: float
) -> np.ndarray:
    """Return left and right row indices of pairs in the same window and scope with an inner product >= ``least``."""
    scopes, matches = segment["scope"].to_numpy(), []
    for start in range(0, len(matrix), window):
        block = slice(start, start + window)
        lookahead = slice(start, start + 2 * window)
        matches.append(
            np.argwhere(matrix[block] @ matrix[lookahead].T >= least) + start
        )
    left, right = pairs = np.vstack(matches).T
    return pairs[
        :, (left < right) & (right <= left + window) & (scopes[left] == scopes[right])
    ]


def _find_window_edges(
    nodes: DataFrame, hashed: DataFrame, window: int, threshold: float
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` rows connecting the pairs verified in the sliding windows of all passes.

    Candidates are prefiltered by signature, so a full vector is shuffled only for passes in which it may have a match.
    """
    bits = 64 * _CODE_WORDS
    flip_prob = acos(threshold) / pi
    max_hamming_distance = bits * flip_prob + _DEVIATIONS * (
        sqrt(bits * flip_prob * (1 - flip_prob)) + 1
    )

    def find_candidates(segment: pa.Table) -> pa.Table:
        signs = 1 - 2 * np.unpackbits(
            to_padded_matrix(segment["code"]).view(np.uint8), axis=1
        ).astype(np.float32)
        candidate_pairs = _find_window_pairs(
            segment, signs, window, bits - 2 * max_hamming_distance
        )
        return segment.select(["node", "place"]).take(
            np.flatnonzero(np.bincount(candidate_pairs.ravel()))
        )

    def verify_pairs(segment: pa.Table) -> pa.Table:
        normalized = normalize_rows(to_padded_matrix(segment["vector"]))
        return build_spanning_edges(
            segment["node"], *_find_window_pairs(segment, normalized, window, threshold)
        )

    # Concatenate the sorted passes into a single global ordering.
    entries = hashed.select("node", "scope", F.posexplode("keys").alias("turn", "key"))
    sort_columns = [F.col(name) for name in ("turn", "scope", "key", "node")]
    positions = add_row_number(entries, sort_columns, "place").select("node", "place")
    candidates = _scan_segments(
        positions.join(hashed.drop("keys"), "node"),
        window,
        find_candidates,
        "node long, place long",
    )
    return _scan_segments(
        candidates.join(nodes.select("node", "scope", "vector"), "node"),
        window,
        verify_pairs,
        EDGE_SCHEMA,
    )


def _add_oversized_bucket_edges(
    links: DataFrame,
    nodes: DataFrame,
    hashed: DataFrame,
    bits: int,
    window: int,
    threshold: float,
) -> DataFrame:
    """Return edges that preserve the connectivity of ``links`` and connect matches in buckets exceeding the window."""

    def find_tile_edges(tile: Tile) -> pa.Table:
        normalized = normalize_rows(to_padded_matrix(tile.rows["vector"]))
        return build_spanning_edges(
            tile.rows["node"],
            *tile.pairs(normalized[tile.left] @ normalized[tile.right].T >= threshold)
        )

    keys = hashed.select("node", "scope", F.posexplode("keys").alias("turn", "key"))
    entries = keys.select(
        "node",
        F.xxhash64("turn", "scope", F.shiftrightunsigned("key", 64 - bits)).alias(
            "group"
        ),
    )
    large_buckets = materialize(
        entries.groupBy("group")
        .count()
        .filter(F.col("count") > window)
        .select("group"),
        "runs",
    )
    if large_buckets.isEmpty():
        return links

    # Skip comparisons within each bucket's largest known component to avoid quadratic work on dense clusters.
    components = materialize(connected_components(links), "components")
    members = join_skewed(disable_broadcast(entries), large_buckets, ["group"]).join(
        components, "node", "left"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node")), "members"
    )
    sizes = members.groupBy("group", "component").count()
    largest_components = sizes.groupBy("group").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    members = (
        join_skewed(members, largest_components, ["group"])
        .select(
            "group", "node", (F.col("component") == F.col("largest")).alias("settled")
        )
        .join(nodes.select("node", "vector"), "node")
    )
    new_edges = compare_open(
        members, F.lit(1 / _VECTORS_PER_BLOCK), find_tile_edges, EDGE_SCHEMA
    )
    return new_edges.union(
        components.filter(F.col("node") != F.col("component")).select(
            "node", "component"
        )
    ).distinct()


def _find_similarity_edges(
    nodes: DataFrame, window: int, threshold: float, miss_rate: float, seed: int
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` rows connecting matching pairs, missing each with probability up to about ``miss_rate``."""
    (max_scope_size,) = nodes.groupBy("scope").count().agg(F.max("count")).first()
    if (max_scope_size or 0) <= window:
        return _find_window_edges(
            nodes, _compute_lsh_keys(nodes, 1, seed), window, threshold
        )
    bits = _prefix_bits(max_scope_size, window)
    hashed = _compute_lsh_keys(
        nodes,
        estimate_required_passes(window << (bits - 1), window, threshold, miss_rate),
        seed,
    )
    return _add_oversized_bucket_edges(
        _find_window_edges(nodes, hashed, window, threshold),
        nodes,
        hashed,
        bits,
        window,
        threshold,
    )


def _count_neighbours(members: DataFrame, threshold: float) -> DataFrame:
    """Count each ``node``'s ``links`` to other nodes in its group, weighted by the number of rows they represent."""
    # By the triangle inequality, any two vectors within half the threshold angle of the leader match each other.
    core_threshold = cos(acos(threshold) / 2) + _SLACK

    def is_near_leader(vectors: pa.Array, leaders: pa.Array) -> pa.Array:
        return pa.array(
            (
                normalize_rows(to_padded_matrix(vectors))
                * normalize_rows(to_padded_matrix(leaders))
            ).sum(axis=1)
            >= core_threshold
        )

    def count_tile_edges(tile: Tile) -> pa.Table:
        normalized = normalize_rows(to_padded_matrix(tile.rows["vector"]))
        copies = tile.rows["copies"].to_numpy()
        left, right = tile.pairs(
            normalized[tile.left] @ normalized[tile.right].T >= threshold
        )
        degrees = np.bincount(left, copies[right], len(normalized)) + np.bincount(
            right, copies[left], len(normalized)
        )
        return pa.table(
            {"node": tile.rows["node"], "links": degrees.astype(np.int64)}
        ).filter(degrees > 0)

    members = compare_with_leader(
        members, "vector", F.arrow_udf(is_near_leader, "boolean")
    )
    core_nodes = members.filter("settled").select("group", "node", "copies")
    core_counts = join_skewed(
        core_nodes,
        core_nodes.groupBy("group").agg(F.sum("copies").alias("rows")),
        ["group"],
    )
    tile_counts = compare_open(
        members,
        F.lit(1 / _VECTORS_PER_BLOCK),
        count_tile_edges,
        "node long, links long",
    )
    partial_counts = tile_counts.union(
        core_counts.select("node", F.col("rows") - F.col("copies"))
    )
    return partial_counts.groupBy("node").agg(F.sum("links").alias("links"))


def cluster_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    within: ColumnOrName | None = None,
    window: int = 256,
    miss_rate: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Rows match if the cosine similarity of their ``embedding``, in double precision, is at least ``threshold``.
    ``n_links`` counts direct matches with other rows. ``component_id`` is the minimum id in the connected component,
    and the row with that id is kept. There are no false positives; ``miss_rate`` determines the number of passes.

    Only vectors with the same dimension and ``within`` value are compared. A row matches nothing if that value is
    null, or if its vector is null, empty, all zeros, or contains a null or non-finite element. Repeated rows match
    like any other exact duplicates, and ``component_id`` is null only if the component has no non-null id. Other
    columns are ignored, and empty input produces no rows.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1 and window > 0):
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and the window must be positive"
        )
    blocking_key = F.lit(0) if within is None else as_column(within)
    is_eligible = (
        blocking_key.isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    keyed_df = vectors.select(
        F.struct(
            id_sort_key("vec_id").alias("rank"),
            F.col("vec_id").cast("long").alias("vec_id"),
        ).alias("owner"),
        F.when(is_eligible, F.struct(*fingerprint(blocking_key, "embedding"))).alias(
            "digest"
        ),
        F.xxhash64(blocking_key, F.size("embedding")).alias("scope"),
        F.col("embedding").alias("vector"),
    )
    nodes = collapse_exact_duplicates(keyed_df, "scope", "vector")
    clusters = label_duplicate_clusters(
        nodes, _find_similarity_edges(nodes, window, threshold, miss_rate, seed)
    )
    members = materialize(
        clusters.join(nodes.select("node", "copies", "vector"), "node"), "members"
    )

    member_stats = members.select("node", "first_of_class").join(
        _count_neighbours(members, threshold), "node", "left"
    )
    stats_by_digest = nodes.select("node", "digest", "first", "copies").join(
        member_stats, "node", "left"
    )
    labeled_df = keyed_df.join(stats_by_digest, "digest", "left").select(
        "owner.vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        F.coalesce("first_of_class", "first", "owner")["vec_id"].alias("component_id"),
    )
    return labeled_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
