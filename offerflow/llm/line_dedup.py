"""Cross-document line deduplication using pairwise alignment.

Two documents that share a rare line form a candidate pair. Their shared rare lines are aligned with patience diff,
and the aligned blocks are removed from the later document. The first pass pairs each document with the earliest
document containing each of its rare lines, which resolves most lines. The second pass pairs it with all other earlier
documents containing a still-unaligned line, so the result is equivalent to aligning every candidate pair.

Frequent lines, such as licence notices, do not indicate that documents are related. They skip alignment and are
marked as duplicates in every document except the earliest one that contains them.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.llm.arrays import iter_strings
from offerflow.llm.documents import document_key
from offerflow.llm.excision import remove_marked_spans
from offerflow.operators.shuffles import join_skewed, disable_broadcast
from offerflow.sources.workspace import materialize

# Matches a non-blank line, excluding the trailing newline.
_LINE_PATTERN = re.compile(r"^[^\S\n]*+\S.*", re.MULTILINE)


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of pairs with increasing first elements, using patience sorting."""
    tails, chains = [], [None]
    for pair in pairs:
        idx = bisect_left(tails, pair)
        tails[idx : idx + 1], chains[idx + 1 : idx + 2] = [pair], [(pair, chains[idx])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _index_unique_lines(lines: Sequence[int], region: range) -> dict[int, int]:
    """Map each line that occurs exactly once in ``region`` to its position, in position order."""
    counts = Counter(lines[region.start : region.stop])
    return {lines[pos]: pos for pos in region if counts[lines[pos]] == 1}


def _index_line_positions(
    lines: Iterable[int], positions: Iterable[int]
) -> dict[int, list[int]]:
    positions_by_line = defaultdict(list)
    for line, pos in zip(lines, positions):
        positions_by_line[line].append(pos)
    return positions_by_line


def _pair_occurrences(
    earlier: Sequence[int], left: range, later: Sequence[int], right: range
) -> list[tuple[int, int]]:
    """Pair the positions of each line's n-th occurrence in the two ranges, sorted by position in ``later``."""
    left_index = _index_line_positions(earlier[left.start : left.stop], left)
    right_index = _index_line_positions(later[right.start : right.stop], right)
    pairs = (
        pair
        for line, positions in right_index.items()
        for pair in zip(left_index.get(line, ()), positions)
    )
    return sorted(pairs, key=lambda pair: pair[1])


def patience_diff(
    earlier: Sequence[int], later: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the position pairs of matching lines, in increasing order in both sequences.

    Match each region's common prefix and suffix, then anchor on the longest common subsequence of lines that are
    unique on both sides. Gaps between anchors are aligned the same way. If a region shares only repeated lines,
    those are used as anchors instead.
    """
    matches = []
    regions = [(range(len(earlier)), range(len(later)))]
    while regions:
        left, right = regions.pop()
        for edge, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and earlier[left[edge]] == later[right[edge]]:
                matches.append((left[edge], right[edge]))
                left, right = left[rest], right[rest]
        left_index, right_index = _index_unique_lines(
            earlier, left
        ), _index_unique_lines(later, right)
        anchors = _longest_increasing_subsequence(
            [
                (left_index[line], pos)
                for line, pos in right_index.items()
                if line in left_index
            ]
        )
        anchors = anchors or _longest_increasing_subsequence(
            _pair_occurrences(earlier, left, later, right)
        )
        if anchors:
            matches += anchors
            gaps = zip(
                [(left.start - 1, right.start - 1), *anchors],
                [*anchors, (left.stop, right.stop)],
            )
            regions += [
                (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
                for low, high in gaps
            ]
    return sorted(matches)


def _hash_lines(texts: pa.Array) -> pa.Array:
    stripped = (
        filter(None, map(str.strip, text.split("\n"))) for text in iter_strings(texts)
    )
    hashes = [
        [xxhash.xxh3_64_intdigest(line.encode()) - 2**63 for line in lines]
        for lines in stripped
    ]
    return pa.array(hashes, pa.list_(pa.int64()))


def _find_aligned_positions(
    earlier: dict[int, list[int]], later: dict[int, list[int]]
) -> list[int]:
    """Return the aligned positions in the later document, given each document's line-to-positions index."""
    shared_lines = earlier.keys() & later.keys()
    left, right = (
        sorted((pos, line) for line in shared_lines for pos in index[line])
        for index in (earlier, later)
    )
    return [
        right[idx][0]
        for _, idx in patience_diff(
            [line for _, line in left], [line for _, line in right]
        )
    ]


def _align_document_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Align each ``is_guest`` row with its reference document, the last preceding row where ``is_guest`` is false."""
    for batch in batches:
        alignments = []
        for row in batch.to_struct_array():
            key = (row["rank"].as_py(), row["tag"].as_py())
            document = (
                key,
                _index_line_positions(row["lines"].as_py(), row["places"].as_py()),
            )
            if not row["is_guest"].as_py():
                reference = document
                continue
            (_, earlier), (later_key, later) = (
                (reference, document) if reference[0] < key else (document, reference)
            )
            alignments.append((*later_key, _find_aligned_positions(earlier, later)))
        fields = [
            ("rank", pa.int64()),
            ("tag", pa.int64()),
            ("places", pa.list_(pa.int32())),
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(alignments, pa.struct(fields)))


def _find_aligned_lines(sequences: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``document`` and ``place`` of each line that aligns with an earlier ``partner`` document.

    Pairs are partitioned by their longer document (``host``), which is shuffled and indexed once per group. This
    avoids reprocessing a long document for every shorter document it overlaps.
    """

    def get_document_sizes(key_col: str) -> DataFrame:
        size = F.struct(F.size("lines").alias("lines"), "document").alias(
            f"sized_{key_col}"
        )
        return disable_broadcast(
            sequences.select(F.col("document").alias(key_col), size)
        )

    size_cols = ("sized_document", "sized_partner")
    group_members = (
        pairs.join(get_document_sizes("document"), "document")
        .join(get_document_sizes("partner"), "partner")
        .select(
            F.greatest(*size_cols)["document"].alias("host"),
            F.least(*size_cols)["document"].alias("guest"),
        )
        .select("host", F.explode(F.array("host", "guest")).alias("document"))
        .distinct()
    )
    aligned = (
        disable_broadcast(group_members)
        .join(sequences, "document")
        .select(
            "host",
            (F.col("document") != F.col("host")).alias("is_guest"),
            "document.*",
            "lines",
            "places",
        )
        .repartition("host")
        .sortWithinPartitions("host", "is_guest")
        .mapInArrow(_align_document_pairs, "rank long, tag long, places array<int>")
    )
    return aligned.select(
        F.struct("rank", "tag").alias("document"), F.explode("places").alias("place")
    )


def _find_shared_rare_lines(rare_lines: DataFrame) -> DataFrame:
    """Return the ``document`` and ``place`` of each rare line that aligns with any earlier document containing it."""
    ordered = rare_lines.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("place", "line"))).alias("own")
    )
    sequences = ordered.select(
        "document", F.col("own.line").alias("lines"), F.col("own.place").alias("places")
    )
    sequences = materialize(sequences, "lines")

    later_occurrences = rare_lines.filter(F.col("document") != F.col("first"))
    first_pass_pairs = later_occurrences.select(
        "document", F.col("first").alias("partner")
    ).distinct()
    aligned = materialize(_find_aligned_lines(sequences, first_pass_pairs), "lines")

    unaligned = disable_broadcast(later_occurrences).join(
        aligned, ["document", "place"], "left_anti"
    )
    second_pass_pairs = (
        disable_broadcast(unaligned.select("document", "line").distinct())
        .join(
            later_occurrences.select("line", F.col("document").alias("partner")), "line"
        )
        .filter(F.col("partner") < F.col("document"))
        .select("document", "partner")
        .distinct()
    )
    return aligned.union(_find_aligned_lines(sequences, second_pass_pairs))


def remove_common_blocks(
    docs: DataFrame, rare_occurrences: int = 100, min_block_chars: int = 20
) -> DataFrame:
    """Remove line blocks found in earlier documents from ``text``, and add ``removed_chars`` and ``removed`` spans.

    Lines are trimmed and compared by 64-bit hash; blank lines neither match nor split a block. A line is rare if
    it occurs at most ``rare_occurrences`` times in the corpus. Frequent lines are removed regardless of length.
    Rare lines in a block shorter than ``min_block_chars`` are treated as coincidental matches and kept, unless the
    block is the entire document. Rare lines that align with no earlier document are also kept, as are lines
    repeated only within one document. Every line is kept in the earliest document that contains it.

    Documents are ordered by ``doc_id`` (nulls last), with ties broken by text hash. Rows with the same ID and text
    count as one document and get the same result. No rows are dropped: null and empty texts are unchanged, and
    exact duplicates become empty. Span offsets are code points in the original text. Texts are never truncated.
    Other columns are preserved unless they share a name with an output column. Empty input returns an empty DataFrame.
    """
    line_hashes = F.arrow_udf(_hash_lines, "array<long>")(F.col("text").cast("string"))
    hashed_docs = docs.select(
        document_key().alias("document"), line_hashes.alias("lines")
    )
    sequences = materialize(hashed_docs.dropDuplicates(["document"]), "lines")

    lines = disable_broadcast(
        sequences.select("document", F.posexplode("lines").alias("place", "line"))
    )
    duplicate_stats = (
        lines.groupBy("line")
        .agg(F.count("*").alias("occurrences"), F.min("document").alias("first"))
        .filter(F.col("occurrences") > 1)
    )
    duplicate_lines = materialize(
        join_skewed(lines, duplicate_stats, ["line"]), "lines"
    )

    is_rare = F.col("occurrences") <= rare_occurrences
    frequent = duplicate_lines.filter(
        ~is_rare & (F.col("document") != F.col("first"))
    ).select("document", "place")
    aligned = _find_shared_rare_lines(duplicate_lines.filter(is_rare))
    matches = aligned.withColumn("is_certain", F.lit(False)).union(
        frequent.withColumn("is_certain", F.lit(True))
    )
    spans = matches.select(
        "document",
        F.col("place").alias("start"),
        (F.col("place") + 1).alias("end"),
        "is_certain",
    )
    return remove_marked_spans(docs, spans, _LINE_PATTERN, min_block_chars)
