"""Substring deduplication by hashing lines, paragraphs and word n-grams.

Texts are segmented into units, which are normalised and hashed. The digests are grouped across the corpus, the
first occurrence of each is kept, and the rest are removed.

Line hashes alone would miss a passage that was pasted into the middle of a line or that spans several short lines.
Word n-grams selected by winnowing (Schleimer, Wilkerson and Aiken, 2003) are therefore units too. Winnowing is
content-defined, so it selects the same n-grams wherever a passage appears.

The selected n-grams rarely reach the boundaries of a duplicate passage. Where a match is adjacent to unmatched
words, a second pass groups all n-grams around each of its occurrences to find the exact word boundaries.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerflow.llm.arrays import (
    iter_strings,
    slice_by_size,
    lengths_to_offsets,
    byte_lengths,
)
from offerflow.llm.documents import document_key
from offerflow.llm.excision import remove_marked_spans
from offerflow.operators.shuffles import join_skewed
from offerflow.sources.workspace import materialize, shuffles_released

_WORD_PATTERN = re.compile(r"\S+")
# A digest is a pair of polynomial hashes over a unit's word hashes, one per odd base, modulo 2 ** 64.
_HASH_BASES = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4B]], np.uint64)
_MAX_CHUNK_BYTES = 16 << 20
_OCCURRENCE_SCHEMA = "high long, low long, rank long, tag long, start int, end int, words int, is_repeat boolean, recurs boolean"


class _TokenizedText:
    """A normalised text with its line ``bounds`` as word offsets and prefix sums for hashing any word span."""

    def __init__(self, text: str, separator: str) -> None:
        lines = [
            line.split()
            for line in unicodedata.normalize("NFC", text.casefold()).split(separator)
        ]
        word_hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                " ".join(map(" ".join, lines)).encode().split(),
            ),
            np.uint64,
        )
        self.bounds = lengths_to_offsets([len(line) for line in lines])
        self.count = len(word_hashes)

        # Prefix-sum differences are scaled by inverse powers so that a span's hash is independent of its position.
        powers = np.cumprod(
            np.broadcast_to(_HASH_BASES, (2, len(word_hashes) + 1)), axis=1
        )
        inverse = np.array(
            [[pow(int(power), -1, 1 << 64)] for power in powers[:, -1]], np.uint64
        )
        self._lowering = powers[:, ::-1] * inverse
        self._sums = np.zeros((2, len(word_hashes) + 1), np.uint64)
        np.cumsum(word_hashes * powers[:, :-1], axis=1, out=self._sums[:, 1:])

    def run_digests(self, size: int) -> np.ndarray:
        """Return the high half of the digest of every n-gram of ``size`` words."""
        return (self._sums[0, size:] - self._sums[0, :-size]) * self._lowering[
            0, : self.count - size + 1
        ]

    def units(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a matrix with one column per span: both digest halves, start, end and the text's word count."""
        digests = (self._sums[:, ends] - self._sums[:, starts]) * self._lowering[
            :, starts
        ]
        return np.vstack(
            [digests.view(np.int64), starts, ends, np.full(len(starts), self.count)]
        )


@dataclass(frozen=True)
class SegmentationConfig:
    """Rules for segmenting texts into units, which are compared ignoring case, Unicode composition and whitespace.

    A whole text is a unit, however few words it has. A line (or a paragraph, if ``separator`` is two newlines) is
    a unit if it reaches ``min_line_words`` or ``min_words``. N-grams of exactly ``min_words`` words are selected so
    that every passage of ``passage_words`` contains one, and a duplicate of that length is removed in full.
    """

    separator: str = "\n"
    min_words: int = 32
    passage_words: int = 50
    min_line_words: int = 8

    def __post_init__(self) -> None:
        if not (self.separator.isspace() and 1 <= self.min_words <= self.passage_words):
            raise ValueError(
                "the separator must be white space, and min_words from 1 to passage_words"
            )
        if self.min_line_words < 1:
            raise ValueError("min_line_words must be positive")

    @property
    def reach(self) -> int:
        """The maximum number of words between a passage boundary and the nearest selected n-gram inside it."""
        return self.passage_words - self.min_words

    def _winnow(self, digests: np.ndarray) -> np.ndarray:
        """Return the indices of the n-grams with the minimum digest in some window, plus the first and last."""
        window_size = min(self.reach + 1, len(digests))
        window_mins = np.zeros(len(digests) + window_size - 1, np.uint64)
        window_mins[window_size - 1 : len(digests)] = sliding_window_view(
            digests, len(digests) - window_size + 1
        ).min(axis=0)
        is_selected = digests == sliding_window_view(window_mins, len(digests)).max(
            axis=0
        )
        is_selected[[0, -1]] = True
        return np.flatnonzero(is_selected)

    def of(self, text: str) -> np.ndarray:
        """Segment a text into units: its winnowed n-grams, its lines and the full text."""
        tokenized = _TokenizedText(text, self.separator)
        size = self.min_words
        line_indices = np.flatnonzero(
            np.diff(tokenized.bounds) >= min(self.min_line_words, size)
        )
        if tokenized.count >= size:
            ngram_starts = self._winnow(tokenized.run_digests(size))
        else:
            ngram_starts = np.empty(0, np.int64)
        text_start = np.zeros(min(tokenized.count, 1), np.int64)
        starts = np.concatenate(
            [ngram_starts, tokenized.bounds[line_indices], text_start]
        )
        return tokenized.units(
            starts,
            np.concatenate(
                [
                    ngram_starts + size,
                    tokenized.bounds[line_indices + 1],
                    text_start + tokenized.count,
                ]
            ),
        )

    def around(self, text: str, anchors: list[int]) -> np.ndarray:
        """Return all n-grams that start within ``reach`` words of any of the ``anchors``."""
        tokenized = _TokenizedText(text, self.separator)
        is_near_anchor = np.zeros(tokenized.count - self.min_words + 1, bool)
        for anchor in anchors:
            is_near_anchor[max(anchor - self.reach, 0) : anchor + self.reach + 1] = True
        starts = np.flatnonzero(is_near_anchor)
        return tokenized.units(starts, starts + self.min_words)


def _extract_occurrences(
    batches: Iterator[pa.RecordBatch], units: SegmentationConfig
) -> Iterator[pa.RecordBatch]:
    """Yield every unit of every document or, if the input has ``anchors``, every n-gram around them.

    ``is_repeat`` flags units with an earlier occurrence in the same chunk, and ``recurs`` flags that occurrence.
    Only non-repeats need grouping by digest, which limits skew from units that appear in every document.
    """
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(byte_lengths(batch["text"]), _MAX_CHUNK_BYTES)
    ):
        keys, unique_indices = np.unique(
            np.column_stack([docs["rank"], docs["tag"]]), axis=0, return_index=True
        )
        texts = iter_strings(docs["text"].take(unique_indices))
        if "anchors" in docs.schema.names:
            doc_units = list(
                map(
                    units.around,
                    texts,
                    docs["anchors"].take(unique_indices).to_pylist(),
                )
            )
        else:
            doc_units = list(map(units.of, texts))
        doc_indices = np.repeat(
            np.arange(len(doc_units)), [columns.shape[1] for columns in doc_units]
        )
        high, low, start, end, word_counts = np.hstack(doc_units)

        order = np.lexsort((start, doc_indices, low, high))
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
        first_indices = np.empty_like(order)
        first_indices[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
        is_repeat = (doc_indices != doc_indices[first_indices]) | (
            start >= end[first_indices]
        )
        recurs = np.bincount(first_indices[is_repeat], minlength=len(first_indices)) > 0
        columns = [
            high,
            low,
            *keys[doc_indices].T,
            *np.array([start, end, word_counts], np.int32),
            is_repeat,
            recurs,
        ]
        yield pa.record_batch(
            columns,
            [
                "high",
                "low",
                "rank",
                "tag",
                "start",
                "end",
                "words",
                "is_repeat",
                "recurs",
            ],
        )


def _find_repeated_units(texts: DataFrame, units: SegmentationConfig) -> DataFrame:
    """Return the first occurrence of each repeated unit and its duplicates, which are flagged ``is_repeat``."""
    occurrences = texts.mapInArrow(
        partial(_extract_occurrences, units=units), _OCCURRENCE_SCHEMA
    )
    # Known repeats go through the same shuffle with salted keys, which avoids hashing texts twice or storing units.
    occurrence_key = F.xxhash64("rank", "tag", "start")
    salted = occurrences.withColumn(
        "high", F.when(F.col("is_repeat"), occurrence_key).otherwise(F.col("high"))
    )

    digest_window = Window.partitionBy("high", "low").orderBy("rank", "tag", "start")
    running_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_rank, first_tag, first_end = (
        F.first(name).over(running_window) for name in ("rank", "tag", "end")
    )
    follows_first = (
        (F.col("rank") != first_rank)
        | (F.col("tag") != first_tag)
        | (F.col("start") >= first_end)
    )
    has_next = F.lead("start").over(digest_window).isNotNull()
    flags = {
        "is_repeat": F.col("is_repeat") | follows_first,
        "recurs": F.col("recurs") | has_next,
    }
    return (
        salted.withColumns(flags).filter("is_repeat or recurs").drop("high", "recurs")
    )


def _find_anchors(matches: DataFrame, units: SegmentationConfig) -> DataFrame:
    """Collect each document's start offsets of n-grams that repeat near an unmatched word in any document."""
    asc_window = Window.partitionBy("rank", "tag").orderBy("start", "end")
    running_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    desc_window = Window.partitionBy("rank", "tag").orderBy(
        F.desc("start"), F.desc("end")
    )
    is_span_start = F.col("start") > F.lag("covered", default=0).over(asc_window)
    is_span_end = F.col("covered") < F.coalesce(
        F.lead("start").over(asc_window), "words"
    )
    is_ngram = F.col("end") - F.col("start") == units.min_words
    boundary_ngrams = (
        matches.filter("is_repeat")
        .withColumn("covered", F.max("end").over(running_window))
        .withColumns(
            {
                "opened": F.when(is_span_start, F.col("start")),
                "closed": F.when(is_span_end, F.col("covered")),
            }
        )
        .withColumns(
            {
                "opened": F.max("opened").over(asc_window),
                "closed": F.min("closed").over(desc_window),
            }
        )
        .filter(
            is_ngram
            & (
                F.least(
                    F.col("start") - F.col("opened"), F.col("closed") - F.col("end")
                )
                < units.reach
            )
        )
    )
    anchor_matches = join_skewed(
        matches.filter(is_ngram), boundary_ngrams.select("low").distinct(), ["low"]
    )
    return anchor_matches.groupBy("rank", "tag").agg(
        F.collect_set("start").alias("anchors")
    )


def _stretches(repeats: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent repeats into spans with a ``start`` and ``end``."""
    boundaries = repeats.groupBy("rank", "tag").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    span_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    span_ends = F.filter(
        "ends", lambda end, i: F.coalesce(F.get("starts", i + 1) > end, F.lit(True))
    )
    return boundaries.select(
        "rank",
        "tag",
        F.inline(F.arrays_zip(span_starts, span_ends)).alias("start", "end"),
    )


def remove_repeated_passages(
    docs: DataFrame, units: SegmentationConfig = SegmentationConfig()
) -> DataFrame:
    """Remove previously seen units from ``text``, and add ``removed_chars`` and the ``removed`` spans.

    Occurrences are ordered by ``doc_id`` (nulls last) and then by position, so duplicates within a document are
    removed too. Different texts with the same id are ordered by text hash. Rows with the same id and text count as
    one document and get the same result. Every row is returned; null, empty and duplicate-free texts are unchanged.
    Spans hold ``start`` and ``end`` as code point offsets into the original text. Texts are never truncated, other
    columns pass through unless an output column has the same name, and empty input gives empty output.
    """
    texts = docs.select(
        document_key().alias("key"), F.col("text").cast("string")
    ).select("key.*", "text")
    # Each step materializes a small table, so only one step's shuffle files are on disk at a time.
    with shuffles_released(docs.sparkSession):
        matches = materialize(_find_repeated_units(texts, units), "matches")
        anchors = materialize(_find_anchors(matches, units), "anchors")
        repeats = matches.union(
            _find_repeated_units(texts.join(anchors, ["rank", "tag"]), units)
        ).filter("is_repeat")
        merged_spans = materialize(_stretches(repeats), "stretches")
    marked_spans = merged_spans.select(
        F.struct("rank", "tag").alias("document"),
        "start",
        "end",
        F.lit(True).alias("is_certain"),
    )
    return remove_marked_spans(docs, marked_spans, _WORD_PATTERN)
