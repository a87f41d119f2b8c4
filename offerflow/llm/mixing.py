"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each document gets a sampling hash (``ticket``) that defines a random order within its source, and each source is
divided into blocks by hash range. A target size consists of zero or more full epochs plus a partial epoch, which
translates to an exact block quota. The quotas are split recursively between the two halves of the shard range by
sampling without replacement, down to individual shards. Each shard therefore gets a disjoint range of every
source's permuted blocks and shuffles their documents locally. The result is equivalent to a global shuffle of the
blocks, without computing a global ordering.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from math import ceil, gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerflow.functions.columns import ColumnOrName, as_column
from offerflow.llm.columns import pack_row, unpack_row
from offerflow.operators.ranking import top_n_per_group
from offerflow.sources.tables import create_small_dataframe
from offerflow.sources.workspace import materialize

_TICKET_BITS = 60
_DIGIT_BITS = 10
# Number of documents near a partial epoch's cutoff to check individually, to meet the target with whole documents.
_CLOSING_DOCUMENTS = 128
_CLOSING_ATTEMPTS = 8
# Largest population that NumPy's multivariate hypergeometric sampler supports.
_MAX_BLOCKS = 10**9 - 1


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _sampling_hash(key: Sequence[ColumnOrName], seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 64 - _TICKET_BITS)


@dataclass(frozen=True)
class MeasuredSources:
    """Documents to mix and the total size of each source, with sources sorted by code point, nulls last."""

    docs: DataFrame
    sizes: dict[str | None, int]
    counts: dict[str | None, int]
    tickets: DataFrame
    size: Column
    key: Sequence[ColumnOrName]
    seed: int


def measure_sources(
    docs: DataFrame,
    size: ColumnOrName,
    key: Sequence[ColumnOrName] = ("doc_id",),
    seed: int = 0,
    max_sources: int = 10_000,
) -> MeasuredSources:
    """Sum the document ``size`` per ``source``, for use in choosing mixing weights.

    A null source forms its own group, and a null size counts as 0. Rows with the same ``key`` (null-safe) are
    sampled as a unit. The totals are collected to the driver, so exceeding ``max_sources`` raises ``ValueError``.
    """
    size = F.zeroifnull(as_column(size).cast("long"))
    measured_df = docs.select(
        F.col("source").cast("string"),
        _sampling_hash(key, seed).alias("ticket"),
        size.alias("size"),
    )
    hashes_df = materialize(measured_df, "tickets")
    totals_df = (
        hashes_df.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .orderBy(F.asc_nulls_last("source"))
    )
    totals = totals_df.take(max_sources + 1)
    if len(totals) > max_sources:
        raise ValueError(f"there are more than {max_sources} sources")
    sizes = {source: total for source, total, _ in totals}
    counts = {source: count for source, _, count in totals}
    return MeasuredSources(docs, sizes, counts, hashes_df, size, key, seed)


def allocate_target_sizes(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    share: float = 1,
    max_epochs: float = 3,
) -> dict[str | None, float]:
    """Allocate ``share`` of the total size by weight, capping each source at ``max_epochs`` times its own size.

    Any excess over a cap is redistributed among the other sources. Sources without a weight get a target of 0.
    """
    if min([share, max_epochs, *weights.values()]) < 0:
        raise ValueError("weights, share and max_epochs must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_size = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_size * active_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source] = float(target)
        remaining_size = remaining_size - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def _join_source_metadata(
    rows: DataFrame, metadata: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Broadcast-join one metadata tuple per source. ``measure_sources`` bounds the number of sources."""
    metadata_df = create_small_dataframe(
        rows.sparkSession, metadata, StructType.fromDDL(f"name string, {schema_ddl}")
    )
    return rows.join(
        F.broadcast(metadata_df), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")


@dataclass
class _PartialEpoch:
    """A selection of all sampling hashes below ``cut``, excluding those in ``skipped`` (a map of hash to size).

    ``missing`` is the size still needed, ``spacing`` the mean hash gap, and ``limit`` the exclusive search bound.
    """

    missing: int
    spacing: int
    cut: int = 0
    limit: int = 0
    skipped: dict[int, int] = field(default_factory=dict)

    def offer(self, sampling_hash: int, size: int) -> bool:
        """Accept the next hash if its size fits in the remaining target, and return whether it was accepted."""
        self.cut, fits = sampling_hash + 1, size <= self.missing
        if fits:
            self.missing -= size
        else:
            self.skipped[sampling_hash] = size
        return fits

    def round_off(self) -> None:
        """Include the skipped hash with the smallest size if that brings the total closer to the target."""
        for size, sampling_hash in sorted(
            (size, sampling_hash) for sampling_hash, size in self.skipped.items()
        )[:1]:
            if size < 2 * self.missing:
                self.missing -= self.skipped.pop(sampling_hash)


def _filter_beyond_cutoffs(
    hashes_df: DataFrame, epochs: Mapping[str | None, _PartialEpoch]
) -> DataFrame:
    metadata = [
        (source, epoch.cut, epoch.limit, epoch.missing)
        for source, epoch in epochs.items()
    ]
    ranges_df = _join_source_metadata(
        hashes_df, metadata, "cut long, limit long, missing long"
    )
    return ranges_df.filter(
        (F.col("ticket") >= F.col("cut"))
        & (F.col("ticket") < F.col("limit"))
        & (F.col("size") > 0)
    )


def _advance_cutoffs(
    hashes_df: DataFrame, epochs: Mapping[str | None, _PartialEpoch]
) -> None:
    """Advance each cutoff to shortly before the first hash that would exceed the target size.

    Uses radix selection, aggregating sizes by one hash digit at a time, to avoid sorting any source.
    """
    for epoch in epochs.values():
        epoch.limit = 1 << _TICKET_BITS
    for shift in range(_TICKET_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        if not epochs:
            break
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy("start")
        ) - F.col("size")
        cutoff_buckets = (
            _filter_beyond_cutoffs(hashes_df, epochs)
            .groupBy("source", "missing", F.shiftright("ticket", shift))
            .agg(
                F.min("ticket").alias("start"),
                F.sum("size").alias("size"),
                F.count("*").alias("documents"),
            )
            .withColumn("missing", F.col("missing") - preceding_size)
            .filter(F.col("missing") >= 0)
            .groupBy("source")
            .agg(F.max(F.struct("start", "missing", "documents")))
            .collect()
        )
        for source, (start, remaining_size, _) in cutoff_buckets:
            epoch = epochs[source]
            epoch.cut, epoch.limit, epoch.missing = (
                start,
                ((start >> shift) + 1) << shift,
                remaining_size,
            )
        epochs = {
            source: epochs[source]
            for source, bucket in cutoff_buckets
            if 2 * bucket["documents"] > _CLOSING_DOCUMENTS
        }


def _plan_partial_epochs(
    sources: MeasuredSources, wanted: Mapping[str | None, int]
) -> dict[str | None, _PartialEpoch]:
    """Select whole documents from each source, in hash order, to approximate its ``wanted`` size."""
    hashes_df = sources.tickets
    hash_space = 1 << _TICKET_BITS
    epochs = {
        source: _PartialEpoch(size, hash_space // sources.counts[source])
        for source, size in wanted.items()
    }
    pending = {source: epoch for source, epoch in epochs.items() if epoch.missing}
    for _ in range(_CLOSING_ATTEMPTS):
        if not pending:
            break
        _advance_cutoffs(hashes_df, pending)
        for epoch in pending.values():
            epoch.limit = min(
                epoch.limit + 2 * _CLOSING_DOCUMENTS * epoch.spacing, hash_space
            )
        candidates_df = (
            _filter_beyond_cutoffs(hashes_df, pending)
            .groupBy("source", "ticket")
            .sum("size")
        )
        candidates = top_n_per_group(
            candidates_df, ["source"], ["ticket"], _CLOSING_DOCUMENTS
        ).collect()
        candidates.sort(key=lambda row: row["place"])
        accepted = Counter(
            source
            for source, sampling_hash, size, _ in candidates
            if epochs[source].offer(sampling_hash, size)
        )
        # Retry sources where most candidates were accepted: an oversized document stopped the search early.
        pending = {
            source: epochs[source]
            for source, count in accepted.items()
            if 2 * count > _CLOSING_DOCUMENTS
        }
    for epoch in epochs.values():
        epoch.round_off()
    return epochs


def compute_shard_quotas(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the splitting tree to one shard and return its sample offset and block count for each source.

    Each node's RNG is seeded by its shard range, so all tasks compute the same split without coordination.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // shards - total * low // shards
        left_quotas = np.random.default_rng(
            [seed, 0, low, high]
        ).multivariate_hypergeometric(quotas, left_size)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def _permute_indices(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Apply a random affine permutation of ``range(size)``. This is sufficient as the blocks are already random."""
    stride, offset = np.random.default_rng(seed).integers(size, size=2).tolist()
    while gcd(stride, size) != 1:
        stride += 1
    return (indices * stride + offset) % size


def _sample_blocks(
    batches: Iterator[pa.RecordBatch],
    blocks: np.ndarray,
    quotas: np.ndarray,
    shards: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        offsets, counts = compute_shard_quotas(quotas, shards, shard, seed)
        samples = [np.empty((4, 0), np.int32)]
        for source_id in np.flatnonzero(counts):
            epochs, indices = np.divmod(
                offsets[source_id] + np.arange(counts[source_id]), blocks[source_id]
            )
            for epoch in np.unique(epochs):
                num_blocks = min(
                    blocks[source_id], quotas[source_id] - epoch * blocks[source_id]
                )
                block_ids = _permute_indices(
                    indices[epochs == epoch],
                    int(num_blocks),
                    [seed, 1, source_id, epoch],
                )
                samples.append(
                    np.array(
                        np.broadcast_arrays(source_id, block_ids, epoch, shard),
                        np.int32,
                    )
                )
        yield pa.record_batch(
            list(np.hstack(samples)), ["number", "block", "epoch", "shard"]
        )


def mix_sources(
    sources: MeasuredSources,
    targets: Mapping[str | None, float],
    shards: int,
    blocks_per_shard: int = 64,
) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``epoch``, ``shard`` and ``shuffle_key``.

    Documents are never split, so each source is within half a document of its target. Sample counts within a source
    differ by at most one, as do block counts across shards. Each shard is contained in a single partition and sorted
    by ``shuffle_key``, so set ``shards`` according to the desired output size per task. Document selection depends
    only on the keys, sizes and seed. Sources of size 0 and empty inputs produce no rows.
    Input columns pass through unchanged, including null and large values, unless an output column has the same name.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    spark = sources.docs.sparkSession
    target_sizes = {
        source: round(targets.get(source, 0))
        for source, size in sources.sizes.items()
        if size
    }
    epoch_splits = {
        source: divmod(target, sources.sizes[source])
        for source, target in target_sizes.items()
        if target
    }
    partial_epochs = _plan_partial_epochs(
        sources, {source: remainder for source, (_, remainder) in epoch_splits.items()}
    )

    block_size = sum(target_sizes.values()) / (shards * blocks_per_shard)
    metadata, block_counts, quotas = [], [], []
    for source_id, (source, (full_epochs, _)) in enumerate(epoch_splits.items()):
        partial_epoch = partial_epochs[source]
        block_counts.append(
            min(ceil(sources.sizes[source] / block_size), sources.counts[source])
        )
        hash_span = ceil(Fraction(1 << _TICKET_BITS, block_counts[-1]))
        quotas.append(
            full_epochs * block_counts[-1] + (partial_epoch.cut - 1) // hash_span + 1
        )
        metadata.append(
            (
                source,
                source_id,
                hash_span,
                full_epochs,
                partial_epoch.cut,
                list(partial_epoch.skipped),
            )
        )
    if sum(quotas) > _MAX_BLOCKS:
        raise ValueError(
            f"a mix has at most {_MAX_BLOCKS} blocks; lower blocks_per_shard"
        )

    sampler = partial(
        _sample_blocks,
        blocks=np.array(block_counts),
        quotas=np.array(quotas),
        shards=shards,
        seed=sources.seed,
    )
    shard_ids_df = spark.range(shards if sum(quotas) else 0)
    samples_df = materialize(
        shard_ids_df.mapInArrow(sampler, "number int, block int, epoch int, shard int"),
        "draws",
    )

    sampling_hash = _sampling_hash(sources.key, sources.seed).alias("ticket")
    hashed_df = sources.docs.select(
        pack_row(), F.col("source").cast("string"), sampling_hash
    )
    in_partial_epoch = (F.col("ticket") < F.col("cut")) & ~F.array_contains(
        "skipped", F.col("ticket")
    )
    shuffled_df = (
        _join_source_metadata(
            hashed_df,
            metadata,
            "number int, span long, epochs long, cut long, skipped array<long>",
        )
        .select(
            "row",
            "number",
            "ticket",
            "span",
            (F.col("epochs") + in_partial_epoch.cast("int")).alias("copies"),
        )
        .filter(F.col("copies") > 0)
        .withColumn("block", F.expr("ticket div span").cast("int"))
        .join(samples_df, ["number", "block"])
        .filter(F.col("epoch") < F.col("copies"))
        .select(
            "row", "epoch", "shard", F.xxhash64("ticket", "epoch").alias("shuffle_key")
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "shuffle_key")
    )
    return unpack_row(
        shuffled_df,
        epoch=shuffled_df.epoch,
        shard=shuffled_df.shard,
        shuffle_key=shuffled_df.shuffle_key,
    )


def audit_mix(
    sources: MeasuredSources, targets: Mapping[str | None, float], mixed: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards`` for each input row.

    ``taken`` is the total size that the document contributes to ``mixed``, including repeats.
    """
    sampling_hash = _sampling_hash(sources.key, sources.seed).alias("ticket")
    # The size in the join key is recomputed on the mixed rows, so a sample only counts if the document is intact.
    join_key = F.struct(
        F.col("source").cast("string"), sampling_hash, sources.size.alias("size")
    )
    samples_df = mixed.groupBy(join_key.alias("document")).agg(
        F.collect_set(F.struct("epoch", "shard")).alias("draws")
    )
    docs = sources.docs.select(
        "doc_id",
        F.col("source").cast("string"),
        sources.size.alias("size"),
        join_key.alias("document"),
    )
    metadata = [
        (source, size, float(targets.get(source, 0)))
        for source, size in sources.sizes.items()
    ]
    shard_ids = F.coalesce(F.sort_array("draws")["shard"], F.array())
    sampled_size = (F.col("size") * F.size(shard_ids)).alias("taken")
    audit_df = _join_source_metadata(
        docs, metadata, "source_size long, target double"
    ).join(samples_df, "document", "left")
    return audit_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        shard_ids.alias("shards"),
    )
