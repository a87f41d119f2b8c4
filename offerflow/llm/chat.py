"""Token-level chat formatting.

Each text is encoded separately, and its surrounding markers are inserted as reserved token ids that no text can
produce. No token therefore spans two turns, and the loss mask can be derived from the cumulative segment lengths.
Marker strings inside a text are also escaped, so the decoded conversation is unambiguous too.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerflow.llm.arrays import (
    to_list_array,
    iter_strings,
    slice_by_size,
    list_lengths,
    lengths_to_offsets,
    byte_lengths,
)
from offerflow.llm.columns import with_struct_fields
from offerflow.llm.sentence_pieces import Decoder, Encoder, PieceModel
from offerflow.operators.ranking import add_row_number
from offerflow.operators.shuffles import join_skewed
from offerflow.sources.workspace import materialize

_MAX_CHUNK_BYTES = 4 << 20
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"


def _default_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format with a sequence ``start`` marker and opening and closing ``markers`` for each role.

    Unlisted roles are written by name: ``other_role`` holds the markers before the name, before the text and after it.
    The loss mask covers the texts of ``learned_role``, plus their closing markers if ``learns_end`` is set.
    """

    start: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_default_markers)
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    learned_role: str = "assistant"
    learns_end: bool = True

    def __post_init__(self) -> None:
        controls = self.controls
        if len(set(controls)) < len(controls) or not all(
            re.fullmatch(r"[^\\]{2,}", text) for text in controls
        ):
            raise ValueError(
                "markers must differ, and have two or more characters and no backslash"
            )

    @property
    def controls(self) -> list[str]:
        """All marker strings in the template."""
        return [
            self.start,
            *(marker for pair in self.markers.values() for marker in pair),
            *self.other_role,
        ]

    def reserved_ids(self, model: PieceModel) -> dict[str, int]:
        """Map each marker to the model's control token id, falling back to the next id beyond the vocabulary."""
        new_ids = count(len(model.surfaces))
        return {
            text: (
                model.control_ids[text] if text in model.control_ids else next(new_ids)
            )
            for text in self.controls
        }


class MarkerEscaper:
    r"""Escapes markers, including already escaped ones, by adding a backslash after their first character.

    ``</s>`` becomes ``<\/s>``, which in turn becomes ``<\\/s>``. All other backslashes are unchanged.
    """

    def __init__(self, template: ChatTemplate) -> None:
        head_pattern = "|".join(
            rf"{re.escape(text[0])}(?=\\*+{re.escape(text[1:])})"
            for text in template.controls
        )
        self._head = re.compile(head_pattern)
        self._escaped_head = re.compile(rf"({head_pattern})\\")

    def escape(self, text: str) -> str:
        """Escape every marker in ``text``."""
        return self._head.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return self._escaped_head.sub(r"\1", text)


class _ChatEncoder:
    def __init__(self, model: PieceModel, template: ChatTemplate) -> None:
        self._template = template
        self._encoder = Encoder(model)
        self._escape = MarkerEscaper(template).escape
        self._reserved = template.reserved_ids(model)

    def _segments(self, turns: pa.StructArray) -> Iterator[tuple[str, bool]]:
        """Yield each marker and escaped text in a sequence, paired with its loss mask flag."""
        template = self._template
        yield template.start, False
        for role, text in zip(
            iter_strings(turns.field("role")), iter_strings(turns.field("text"))
        ):
            if role in template.markers:
                *header, end_marker = template.markers[role]
            else:
                role_marker, text_marker, end_marker = template.other_role
                header = [role_marker, self._escape(role), text_marker]
            yield from ((segment, False) for segment in header)
            yield self._escape(text), role == template.learned_role
            yield end_marker, role == template.learned_role and template.learns_end

    def assemble(self, sequences: pa.ListArray) -> pa.StructArray:
        segments_by_sequence = [
            list(self._segments(turns.values)) for turns in sequences
        ]
        texts, loss_flags = zip(
            *(segment for segments in segments_by_sequence for segment in segments)
        )
        marker_ids = np.array([self._reserved.get(text, -1) for text in texts])
        is_marker = marker_ids >= 0
        contents = [
            b"" if is_reserved else text.encode()
            for text, is_reserved in zip(texts, is_marker)
        ]
        content_ids, content_offsets = self._encoder.encode_verbatim(contents)

        ids = np.insert(
            content_ids, content_offsets[:-1][is_marker], marker_ids[is_marker]
        )
        segment_offsets = lengths_to_offsets(np.diff(content_offsets) + is_marker)
        mask_deltas = np.bincount(
            segment_offsets[:-1],
            np.diff(np.array(loss_flags, int), prepend=0),
            len(ids),
        )
        sequence_offsets = segment_offsets[
            lengths_to_offsets([len(segments) for segments in segments_by_sequence])
        ]
        columns = {
            "text": pa.array(
                [
                    "".join(text for text, _ in segments)
                    for segments in segments_by_sequence
                ]
            ),
            "token_ids": to_list_array(ids, sequence_offsets),
            "loss_mask": to_list_array(np.cumsum(mask_deltas) > 0, sequence_offsets),
        }
        return pa.record_batch(columns).to_struct_array()


def _split_long_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's ``part`` index and ``parts`` count. Only long conversations need distributed row numbering."""
    turn_counts = turns.groupBy("conversation").count()
    long_conv_ids = materialize(
        turn_counts.where(F.col("count") > max_turns).select("conversation"),
        "conversations",
    )
    unsplit = turns.join(long_conv_ids, "conversation", "left_anti").withColumns(
        {"part": F.lit(0), "parts": F.lit(1)}
    )
    if long_conv_ids.isEmpty():
        return unsplit
    sort_columns = [F.col("conversation"), F.col("turn")]
    numbered = add_row_number(
        turns.join(long_conv_ids, "conversation", "left_semi"), sort_columns, "place"
    )
    stats = numbered.groupBy("conversation").agg(
        F.min("place").alias("first"),
        F.ceil(F.count("*") / max_turns).cast("int").alias("parts"),
    )
    part = F.floor((F.col("place") - F.col("first")) / max_turns).cast("int")
    return unsplit.union(
        join_skewed(numbered, stats, ["conversation"]).select(
            "conversation", "turn", part, "parts"
        )
    )


def format_chats(
    turns: DataFrame,
    model: PieceModel,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
) -> DataFrame:
    """Build training sequences from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each sequence has a ``conv_id``, the formatted ``text``, its ``token_ids`` and a per-token ``loss_mask``.
    Conversations with more than ``max_turns`` turns are split into ``parts`` with a zero-based ``part`` index, to
    bound task memory. Texts are never truncated or normalized, so the model must have byte fallback pieces.

    Turns are ordered by number (nulls last), with ties broken by role and text; duplicate rows are kept. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces no sequences.
    """
    if not model.byte_ids:
        raise ValueError("the model has no byte pieces, so it cannot encode every text")

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _ChatEncoder(model, template)
        for batch in batches:
            offsets = lengths_to_offsets(byte_lengths(batch.flatten().field("text")))[
                lengths_to_offsets(list_lengths(batch))
            ]
            yield from (
                encoder.assemble(batch[chunk])
                for chunk in slice_by_size(np.diff(offsets), _MAX_CHUNK_BYTES)
            )

    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turn = F.struct(
        F.isnull("turn").alias("is_last"),
        F.col("turn").cast("long").alias("number"),
        role,
        text,
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_turns = turns.select(
        F.struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    turns_by_part = _split_long_conversations(keyed_turns, max_turns).groupBy(
        "conversation.conv_id", "part", "parts"
    )
    sequences = turns_by_part.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    encoded = F.arrow_udf(
        encode_batches, "text string, token_ids array<int>, loss_mask array<boolean>"
    )("turns")
    return with_struct_fields(sequences, encoded).drop("turns")


class _ChatAuditor:
    def __init__(self, model: PieceModel, template: ChatTemplate) -> None:
        self._decode = Decoder(model).decode_verbatim
        self._unescape = MarkerEscaper(template).unescape
        self._marker_of = {
            token_id: marker
            for marker, token_id in template.reserved_ids(model).items()
        }
        self._is_marker = np.isin(
            np.arange(len(model.surfaces) + len(self._marker_of)), list(self._marker_of)
        )
        self._role_after = {
            start_marker: role for role, (start_marker, _) in template.markers.items()
        }
        self._before_text = template.other_role[1]

    def _stretches(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode a sequence into ``(marker, text)`` pairs, where each text extends to the next marker."""
        indices = np.flatnonzero(self._is_marker[ids])
        texts = self._decode(
            np.delete(ids, indices),
            np.append(indices, len(ids)) - np.arange(len(indices) + 1),
        )
        return list(zip(map(self._marker_of.get, ids[indices].tolist()), texts))

    def _turns(self, segments: list[tuple[str, str]]) -> Iterator[tuple[str, str]]:
        for (_, role_name), (marker, text) in zip(segments, segments[1:]):
            if marker in self._role_after or marker == self._before_text:
                yield self._role_after.get(
                    marker, self._unescape(role_name)
                ), self._unescape(text)

    def _learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        indices = np.flatnonzero(mask & ~self._is_marker[ids])
        run_offsets = np.append(
            np.flatnonzero(np.diff(indices, prepend=-2) > 1), len(indices)
        )
        return "".join(map(self._unescape, self._decode(ids[indices], run_offsets)))

    def digest(self, parts: Iterable[pa.StructScalar]) -> dict[str, int | str]:
        totals = dict.fromkeys(
            ["n_turns", "loss_chars", "formatted_chars", "n_tokens"], 0
        )
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in parts:
            ids, mask = (
                part[name].values.to_numpy(zero_copy_only=False)
                for name in ("token_ids", "loss_mask")
            )
            segments, loss_text = self._stretches(ids), self._learned_text(ids, mask)
            for role, text in self._turns(segments):
                turns_hash.update(f"{role}\n{text}\n".encode())
                totals["n_turns"] += 1
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
            totals["formatted_chars"] += sum(
                len(marker) + len(text) for marker, text in segments
            )
            totals["n_tokens"] += len(ids)
        return {
            **totals,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }


def digest_chats(
    sequences: DataFrame, model: PieceModel, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit ``format_chats`` output using only its token ids and loss masks, returning one row per ``conv_id``.

    ``n_turns`` and ``turns_sha256`` cover the decoded turns, each serialized as role, line feed, text, line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the mask. ``formatted_chars`` and
    ``n_tokens`` include the markers. Partial SHA-256 digests cannot be merged, so a split conversation is streamed
    through a single task, one part at a time. Other conversations are not shuffled.
    """
    schema = StructType(
        [sequences.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        auditor = _ChatAuditor(model, template)
        parts = (part for batch in batches for part in batch.to_struct_array())
        conversations = groupby(parts, lambda part: part["conv_id"].as_py())
        for rows in batched(
            (
                {"conv_id": conv_id, **auditor.digest(group)}
                for conv_id, group in conversations
            ),
            1024,
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    tokens_df = sequences.select("conv_id", "part", "parts", "token_ids", "loss_mask")
    split_df = (
        tokens_df.where(F.col("parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        tokens_df.where(F.col("parts") == 1)
        .mapInArrow(digest, schema)
        .union(split_df.mapInArrow(digest, schema))
    )
