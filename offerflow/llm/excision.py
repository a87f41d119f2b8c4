"""Remove marked words or lines from documents and record the offsets of the removed spans."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from offerflow.llm.arrays import iter_strings
from offerflow.llm.columns import pack_row, unpack_row, with_struct_fields
from offerflow.llm.documents import document_key
from offerflow.operators.shuffles import join_skewed

_EDIT_SCHEMA = (
    "text string, removed_chars long, removed array<struct<start: long, end: long>>"
)


def _build_coverage_mask(marks: pa.StructArray, units: int) -> np.ndarray:
    """Return a boolean mask of the units covered by a mark, with one trailing sentinel element."""
    start_counts, end_counts = (
        np.bincount(marks.field(name), minlength=units + 1) for name in ("start", "end")
    )
    return np.cumsum(start_counts - end_counts) > 0


def _find_marked_runs(is_marked: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(is_marked, prepend=False)).reshape(-1, 2)


def _iter_removed_spans(
    text: str, marks: pa.StructArray, pattern: re.Pattern, min_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the character spans to remove, each including the adjacent whitespace on the side with fewer newlines."""
    unit_spans = np.fromiter(
        (match.span() for match in pattern.finditer(text)), (np.int64, 2)
    )
    removal_mask = _build_coverage_mask(
        marks.filter(marks.field("is_certain")), len(unit_spans)
    )
    for first, stop in _find_marked_runs(_build_coverage_mask(marks, len(unit_spans))):
        if unit_spans[stop - 1, 1] - unit_spans[
            first, 0
        ] >= min_chars or stop - first == len(unit_spans):
            removal_mask[first:stop] = True
    for first, stop in _find_marked_runs(removal_mask):
        start = int(unit_spans[first, 0])
        end = int(unit_spans[stop - 1, 1])
        prev_end = int(unit_spans[first - 1, 1]) if first else 0
        next_start = int(unit_spans[stop, 0]) if stop < len(unit_spans) else len(text)
        if first == 0:
            yield prev_end, next_start
        elif stop == len(unit_spans) or text.count("\n", prev_end, start) <= text.count(
            "\n", end, next_start
        ):
            yield prev_end, end
        else:
            yield start, next_start


def remove_marked_spans(
    docs: DataFrame, marks: DataFrame, pattern: re.Pattern, min_chars: int = 0
) -> DataFrame:
    """Remove the marked units from each ``text``, and add ``removed_chars`` and the ``removed`` spans.

    Each mark has a ``document`` key and zero-based ``start`` and ``end`` indices into the units matched by ``pattern``.
    Adjacent or overlapping marks merge into one run, which is removed if it has at least ``min_chars`` characters or
    covers the whole text. Marks with ``is_certain`` set are always removed. Spans are zero-based, half-open code point
    ranges in the original text. Texts are shuffled at most once, and only those with marks are sent to Python.
    """
    edit_type = to_arrow_type(StructType.fromDDL(_EDIT_SCHEMA))

    def edit_text(
        text: str, doc_marks: pa.ListScalar
    ) -> tuple[str | None, int, list[tuple[int, int]]]:
        if not doc_marks.is_valid:
            return None, 0, []
        spans = list(_iter_removed_spans(text, doc_marks.values, pattern, min_chars))
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        remaining_text = "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        return remaining_text if spans else None, len(text) - len(remaining_text), spans

    def edit_batch(texts: pa.Array, mark_lists: pa.Array) -> pa.Array:
        return pa.array(
            list(map(edit_text, iter_strings(texts), mark_lists)), edit_type
        )

    marks_by_doc = marks.groupBy("document").agg(
        F.collect_list(F.struct("start", "end", "is_certain")).alias("marks")
    )
    marked = join_skewed(
        docs.select(document_key().alias("document"), pack_row()),
        marks_by_doc,
        ["document"],
        "left",
    )
    original = F.col("row.text").cast("string")
    edited = with_struct_fields(
        marked,
        F.arrow_udf(edit_batch, _EDIT_SCHEMA)(
            F.when(F.isnotnull("marks"), original), "marks"
        ),
    )
    return unpack_row(
        edited,
        text=F.coalesce("text", original),
        removed_chars=edited.removed_chars,
        removed=edited.removed,
    )
