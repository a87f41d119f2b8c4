"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

1. Compute each text's MinHash values in one pass. Bands of values become LSH bucket keys, and the low bits of all
   values are packed into a signature. Identical shingle sets are collapsed into one node.
2. Treat nodes that share a bucket as candidates. Each bucket's leader is its most connected node. Buckets with the
   same leader form one group, so a large cluster of near duplicates is processed once rather than once per band.
3. Estimate Jaccard similarity from signature mismatches to filter out false positives.
4. Fetch the texts of the remaining candidates and verify every edge against the full shingle sets.

Buckets are never truncated. The only approximation is that a similar pair may not share any bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, reduce
from math import ceil, log, log1p, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.llm.arrays import (
    iter_bytes,
    to_list_array,
    to_padded_matrix,
    list_lengths,
)
from offerflow.llm.classes import (
    EDGE_SCHEMA,
    collapse_exact_duplicates,
    label_duplicate_clusters,
    build_spanning_edges,
)
from offerflow.llm.columns import pack_row, with_struct_fields
from offerflow.llm.documents import document_key
from offerflow.llm.tiles import (
    Tile,
    compare_with_leader,
    compare_open,
    balanced_load,
    with_leader,
)
from offerflow.operators.ranking import top_n_per_group
from offerflow.operators.shuffles import join_skewed, disable_broadcast
from offerflow.sources.workspace import materialize

_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_AT_ONCE = 512
# The probability of underestimating similarity by this many standard deviations is about 1e-8.
_DEVIATIONS = 6
_SIGNATURES_PER_BLOCK = 512
_SETS_PER_BLOCK = 512
_SHINGLES_PER_BLOCK = 1 << 19


@dataclass(frozen=True)
class MinHashConfig:
    """Shingling, similarity and LSH settings for near-duplicate detection.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text's shingle set contains its
    distinct n-grams of ``shingle_words`` words; shorter texts form a single shingle. Two texts are near duplicates
    if their Jaccard similarity is at least ``threshold``. Each band has ``band_size`` MinHash values, and the band
    count keeps the false negative rate at the threshold within ``miss_rate``; it is far lower for more similar pairs.
    Signatures store ``bits`` bits of each MinHash value.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_size: int = 5
    miss_rate: float = 1e-5
    bits: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if min(self.shingle_words, self.band_size, self.bits) < 1 or self.bits > 16:
            raise ValueError(
                "shingle_words and band_size must be positive, and bits from 1 to 16"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands. Each text is assigned to one bucket per band."""
        return ceil(log(self.miss_rate) / log1p(-(self.threshold**self.band_size)))

    @property
    def hashes(self) -> int:
        """The number of hash functions needed for all bands, rounded up to a multiple of 64 for bit packing."""
        return 64 * ceil(self.bands * self.band_size / 64)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a UTF-8 text as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingles = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            shingles = shingles[:-1] * _WORD_FACTOR + word_hashes[offset:]
        shingles.sort()
        return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))

    def estimate(self, mismatches: np.ndarray | Column) -> np.ndarray | Column:
        """Estimate Jaccard similarity from the number of mismatched b-bit values, correcting for random collisions."""
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.hashes - collision_prob) / (1 - collision_prob)

    def is_plausible(self, mismatches: np.ndarray | Column) -> np.ndarray | Column:
        """Return whether the estimated similarity meets the threshold, allowing for estimation error."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_dev = sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        return self.estimate(mismatches) >= self.threshold - _DEVIATIONS * std_dev

    def is_link(
        self, intersection_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether the Jaccard similarity of two sets meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            intersection_size * threshold.denominator
            >= (total_size - intersection_size) * threshold.numerator
        )


def _sketch_texts(texts: pa.Array, config: MinHashConfig) -> dict[str, pa.Array]:
    rng = np.random.default_rng(config.seed)
    multipliers, offsets = rng.integers(
        1 << 32, size=(2, config.hashes), dtype=np.uint32
    ) | np.uint32(1)
    band_factors = rng.integers(
        1 << 64, size=(config.bands, config.band_size), dtype=np.uint64
    )
    minhashes = np.full((len(texts), config.hashes), (1 << 32) - 1, np.uint32)
    sizes, digests = [], []
    for text_minhashes, text in zip(minhashes, iter_bytes(texts)):
        shingles = config.shingles(text)
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles) if len(shingles) else None)
        high_bits = (shingles >> 32).astype(np.uint32)[:, None]
        for start in range(0, len(high_bits), _SHINGLES_AT_ONCE):
            permuted = high_bits[start : start + _SHINGLES_AT_ONCE] * multipliers
            permuted += offsets
            np.minimum(text_minhashes, permuted.min(axis=0), out=text_minhashes)

    buckets = np.einsum(
        "tbm,bm->tb",
        minhashes[:, : band_factors.size].reshape(-1, *band_factors.shape),
        band_factors,
    )
    # The low bits of a product depend on only a few input bits, so XOR-fold the high bits in before truncating.
    folded = (minhashes ^ (minhashes >> 16)).astype(np.uint16)
    bit_planes = np.hstack(
        [np.packbits((folded >> bit) & 1, axis=1) for bit in range(config.bits)]
    )

    def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
        words = matrix.view(np.int64)
        return to_list_array(words.ravel(), np.arange(len(words) + 1) * words.shape[1])

    return {
        "n_shingles": pa.array(sizes, pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "buckets": matrix_to_list_array(buckets),
        "signature": matrix_to_list_array(bit_planes),
    }


def compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's sketch: ``owner``, ``n_shingles``, shingle set ``digest``, LSH ``buckets`` and ``signature``.

    Signatures are stored as bit planes: the lowest bit of every MinHash value, then the next bit, and so on.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"owner": batch["owner"], **_sketch_texts(batch["text"], config)}
            )

    doc_ref = F.struct(
        document_key().alias("document"), F.col("doc_id").cast("long").alias("doc_id")
    )
    texts = docs.select(doc_ref.alias("owner"), F.col("text").cast("string"))
    sketch_schema = (
        "n_shingles long, digest binary, buckets array<long>, signature array<long>"
    )
    return texts.mapInArrow(
        sketch_batches,
        f"owner {texts.schema['owner'].dataType.simpleString()}, {sketch_schema}",
    )


def signature_distance(left: Column, right: Column, config: MinHashConfig) -> Column:
    """Count the b-bit MinHash values that differ between two signatures."""
    words_per_plane = config.hashes // 64

    def count_mismatches(word_idx: int) -> Column:
        indices = range(word_idx, words_per_plane * config.bits, words_per_plane)
        return F.bit_count(
            reduce(
                lambda a, b: a.bitwiseOR(b),
                (left[idx].bitwiseXOR(right[idx]) for idx in indices),
            )
        )

    return sum(map(count_mismatches, range(words_per_plane)))


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``signature`` once per candidate ``group`` in which it shares an LSH bucket."""
    entries = disable_broadcast(
        nodes.select("node", F.explode("buckets").alias("bucket"))
    )
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    connectivity = (
        join_skewed(entries, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets"))
    )
    candidates = materialize(
        connectivity.join(nodes.select("node", "first", "signature"), "node"),
        "candidates",
    )
    leader_sort_key = F.struct(-F.col("company"), "first").alias("standing")
    entries = disable_broadcast(
        candidates.select("node", leader_sort_key, F.explode("buckets").alias("bucket"))
    )
    leaders = entries.groupBy("bucket").agg(F.min_by("node", "standing").alias("group"))
    groups = (
        join_skewed(entries, leaders, ["bucket"])
        .groupBy("node")
        .agg(F.collect_set("group").alias("groups"))
    )
    members = groups.join(candidates, "node").select(
        F.explode("groups").alias("group"), "node", "signature"
    )
    return materialize(members, "candidates")


def _filter_candidates_by_signature(
    candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the ``groups`` in which each ``node`` has a plausible signature match or is the leader of one that does."""

    def find_matching_nodes(tile: Tile) -> pa.Table:
        bit_planes = (
            to_padded_matrix(tile.rows["signature"])
            .view(np.uint64)
            .reshape(len(tile.rows), config.bits, -1)
        )
        differences = (
            plane[tile.left, None] ^ plane[tile.right]
            for plane in bit_planes.swapaxes(0, 1)
        )
        mismatches = np.bitwise_count(reduce(np.bitwise_or, differences)).sum(axis=2)
        return tile.rows.select(["group", "node"]).take(
            np.union1d(*tile.pairs(config.is_plausible(mismatches)))
        )

    members = compare_with_leader(
        candidates,
        "signature",
        lambda member, leader: config.is_plausible(
            signature_distance(member, leader, config)
        ),
    )
    leader_matches = members.filter(
        F.col("settled") & (F.col("node") != F.col("group"))
    ).select("group", "node")
    load = balanced_load(members, _SIGNATURES_PER_BLOCK)
    pairwise_matches = compare_open(
        members, load, find_matching_nodes, "group long, node long"
    )
    with_leaders = leader_matches.union(pairwise_matches).withColumn(
        "node", F.explode(F.array("node", "group"))
    )
    return (
        with_leaders.distinct()
        .groupBy("node")
        .agg(F.collect_list("group").alias("groups"))
    )


def _compute_shingle_differences(
    texts: pa.Array, leader_texts: pa.Array, config: MinHashConfig
) -> pa.StructArray:
    """Return each shingle set's ``size``, its symmetric ``difference`` from the leader's, and whether they match."""
    # Members of a group are usually consecutive, so a small cache avoids recomputing the leader's shingles.
    get_shingles = lru_cache(maxsize=2)(config.shingles)
    sizes = np.zeros((len(texts), 2), np.int64)
    differences = []
    for pair_sizes, pair in zip(
        sizes, zip(iter_bytes(texts), iter_bytes(leader_texts))
    ):
        member_shingles, leader_shingles = map(get_shingles, pair)
        pair_sizes[:] = len(member_shingles), len(leader_shingles)
        differences.append(
            np.setxor1d(member_shingles, leader_shingles, assume_unique=True).view(
                np.int64
            )
        )
    difference_array = pa.array(differences, pa.list_(pa.int64()))
    total_sizes = sizes.sum(axis=1)
    is_match = config.is_link(
        (total_sizes - list_lengths(difference_array)) // 2, total_sizes
    )
    return pa.record_batch(
        {"size": sizes[:, 0], "difference": difference_array, "settled": is_match}
    ).to_struct_array()


def _verify_candidate_edges(members: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges that give each group the same connected components as exact Jaccard comparison.

    The symmetric difference of two sets equals that of their symmetric differences from a third set. Once a member
    has been compared with its leader, that small difference can therefore replace its full text.
    """

    def compute_differences(texts: pa.Array, leader_texts: pa.Array) -> pa.Array:
        return _compute_shingle_differences(texts, leader_texts, config)

    def build_tile_edges(tile: Tile) -> pa.Table:
        total_sizes, difference_sizes = (
            counts[tile.left, None] + counts[tile.right]
            for counts in (
                tile.rows["size"].to_numpy(),
                list_lengths(tile.rows["difference"]),
            )
        )
        intersection_sizes = (total_sizes - difference_sizes) // 2 + tile.overlaps(
            "difference"
        )
        return build_spanning_edges(
            tile.rows["node"],
            *tile.pairs(config.is_link(intersection_sizes, total_sizes)),
        )

    comparison = F.arrow_udf(
        compute_differences, "size long, difference array<long>, settled boolean"
    )("text", "leader")
    # Deduplicate: the text join returns every copy of a duplicate row, and all copies would land in the same block.
    deduplicated = (
        with_struct_fields(with_leader(members, "text"), comparison)
        .drop("text", "leader")
        .distinct()
    )
    members = materialize(deduplicated, "differences")
    load = F.greatest(
        balanced_load(members, _SETS_PER_BLOCK),
        F.size("difference") / _SHINGLES_PER_BLOCK,
    )
    leader_edges = members.filter(
        F.col("settled") & (F.col("node") != F.col("group"))
    ).select("node", "group")
    return compare_open(members, load, build_tile_edges, EDGE_SCHEMA).union(
        leader_edges
    )


def _assign_clusters(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``owner``, ``n_shingles`` and cluster representative (``first_of_class``)."""
    sketches = materialize(compute_sketches(docs, config), "sketches")
    nodes = collapse_exact_duplicates(sketches, "buckets", "signature")
    candidates = _filter_candidates_by_signature(_build_candidate_groups(nodes), config)
    candidate_keys = materialize(
        candidates.join(nodes.select("node", "first.document"), "node"), "candidates"
    )
    # Candidates grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    keyed_docs = docs.select(
        document_key().alias("document"), F.col("text").cast("string")
    )
    texts = keyed_docs.join(candidate_keys.hint("shuffle_hash"), "document")
    members = materialize(
        texts.select(F.explode("groups").alias("group"), "node", "text"), "texts"
    )
    clusters = label_duplicate_clusters(nodes, _verify_candidate_edges(members, config))
    clusters_by_digest = nodes.select("node", "digest", "first").join(
        clusters, "node", "left"
    )
    representative = F.coalesce("first_of_class", "first", "owner").alias(
        "first_of_class"
    )
    return sketches.join(clusters_by_digest, "digest", "left").select(
        "owner", "n_shingles", representative
    )


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` flags the document with that
    ID. Null texts and texts without words match nothing. Rows are clustered by text only, so duplicate rows get
    the same result. ``component_id`` is null only if every ID in the cluster is null. Texts are never truncated,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    clusters = _assign_clusters(docs, config)
    labelled = clusters.select(
        "owner.doc_id",
        "n_shingles",
        F.col("first_of_class.doc_id").alias("component_id"),
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest ID per ``cluster_near_duplicates`` cluster, preserving all columns."""
    clusters = _assign_clusters(docs, config)
    duplicates = materialize(
        clusters.filter(F.col("owner") != F.col("first_of_class")).select(
            "owner.document"
        ),
        "surplus",
    )
    keyed_docs = docs.select(document_key().alias("document"), pack_row())
    # Deduplication and the join share one shuffle of the texts. An anti join would be pushed down and need its own.
    deduplicated = top_n_per_group(keyed_docs, ["document"], [F.lit(True)], 1)
    return (
        deduplicated.join(duplicates, "document", "left")
        .filter(duplicates["document"].isNull())
        .select("row.*")
    )
