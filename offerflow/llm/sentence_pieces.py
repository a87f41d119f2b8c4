"""SentencePiece encoding and decoding. The encoder uses a Viterbi search that reuses work across words.

Pieces never cross word boundaries, so a task only encodes the distinct words in its texts. Processing them in
sorted order is a depth-first traversal of their trie: each word reuses the forward scores of the prefix it shares
with the previous word and only computes the remaining suffix.

For unigram models, each piece contributes its own score. BPE models have no such scores, but a BPE encoding is the
unique sequence in which each adjacent pair is also the encoding of its own text (Berglund and van der Merwe, 2023).
A BPE piece therefore scores 0 after a compatible piece and negative infinity otherwise. In both cases the token
ids match the SentencePiece library. No shuffle is required.
"""

import gc
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from offerflow.llm.arrays import (
    iter_bytes,
    to_list_array,
    iter_strings,
    slice_by_size,
    list_lengths,
    lengths_to_offsets,
    byte_lengths,
)
from offerflow.llm.columns import with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece marks the start of a word with this character. This module represents it as a plain space.
_WORD_BOUNDARY_MARKER = "▁"
# Subtracted from the lowest piece score to score unknown characters in a unigram model.
_UNKNOWN_PENALTY = 10
_MAX_CHUNK_BYTES = 4 << 20
_MAX_CHUNK_IDS = 1 << 17
_MAX_GAINS = 2_000_000


@dataclass(frozen=True)
class PieceModel:
    """Model data needed by tasks. ``pieces`` maps text to (id, score); ``surfaces`` holds each id's decoded bytes."""

    serialized: bytes
    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    control_ids: dict[str, int]
    merges_pairs: bool
    adds_space: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a unigram or BPE model from a local file, by default from the ``TOKENIZER_DIR`` directory."""
        serialized = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        model = model_format.ModelProto.FromString(serialized)
        trainer_spec = model.trainer_spec
        pieces = {}
        surfaces = []
        byte_ids = {}
        control_ids = {}
        for token_id, entry in enumerate(model.pieces):
            text = entry.piece.replace(_WORD_BOUNDARY_MARKER, " ")
            if entry.type == entry.NORMAL and " " not in text.lstrip(" "):
                pieces[text] = token_id, entry.score
                surfaces.append(text.encode())
            elif entry.type == entry.BYTE:
                surfaces.append(bytes.fromhex(text[3:5]))
                byte_ids[surfaces[-1]] = token_id
            elif entry.type == entry.CONTROL:
                control_ids[text] = token_id
                surfaces.append(b"")
            elif entry.type == entry.UNKNOWN:
                surfaces.append(trainer_spec.unk_surface.encode())
            else:
                raise ValueError(
                    f"{entry.piece!r} is user-defined, unused or reaches across words"
                )
        if trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE):
            raise ValueError("only unigram and BPE models can be used")
        return cls(
            serialized,
            pieces,
            surfaces,
            byte_ids=[byte_ids[byte] for byte in sorted(byte_ids)],
            unknown_id=trainer_spec.unk_id,
            control_ids=control_ids,
            merges_pairs=trainer_spec.model_type == trainer_spec.BPE,
            adds_space=model.normalizer_spec.add_dummy_prefix,
        )


class _MemoCache(dict):
    """Memoizes a function. Values are computed on first access, and cache hits are plain dict lookups."""

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key: str) -> object:
        self[key] = value = self.compute(key)
        return value


class Encoder:
    """Encodes batches of texts within a task, using bounded, lazily populated caches."""

    def __init__(self, model: PieceModel) -> None:
        # Free the caches from the worker's previous task, which reference cycles would otherwise keep in memory.
        gc.collect()
        self._model = model
        self._normalizer = sentencepiece.SentencePieceProcessor(
            model_proto=model.serialized
        )
        self._scores = {text: score for text, (_, score) in model.pieces.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            text[:length] for text in model.pieces for length in range(2, len(text) + 1)
        }
        self._gains = _MemoCache(lambda piece: _MemoCache(partial(self._gain, piece)))
        self._states = _MemoCache(self._state)
        self._reversed_ids = _MemoCache(lambda piece: self._ids(piece)[::-1])

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to ``text``, highest score first, breaking ties by leftmost position."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -inf:
                break
            parts[best_index] += parts.pop(best_index + 1)
        return parts

    def _gain(self, piece: str, prev_piece: str) -> float:
        if not self._model.merges_pairs:
            return self._scores.get(piece, self._unknown_score)
        return (
            0.0
            if self._merged(prev_piece + piece)
            == ([prev_piece, piece] if prev_piece else [piece])
            else -inf
        )

    def _state(
        self, suffix: str
    ) -> tuple[_MemoCache, list[tuple[int, str, _MemoCache]]]:
        """Return the state transitions and candidate final pieces for a text ending in ``suffix``."""

        def get_next_state(char: str) -> tuple:
            next_suffix = suffix + char
            while len(next_suffix) > 1 and next_suffix not in self._beginnings:
                next_suffix = next_suffix[1:]
            return self._states[next_suffix]

        suffixes = (suffix[start:] for start in range(len(suffix)))
        pieces = [
            piece for piece in suffixes if piece in self._scores or len(piece) == 1
        ]
        return _MemoCache(get_next_state), [
            (len(piece), piece, self._gains[piece]) for piece in pieces
        ]

    def _ids(self, piece: str) -> list[int]:
        model = self._model
        if piece in model.pieces:
            return [model.pieces[piece][0]]
        return (
            [model.byte_ids[byte] for byte in piece.encode()]
            if model.byte_ids
            else [model.unknown_id]
        )

    def _walk_trie(self, words: list[str]) -> pa.ListArray:
        """Encode distinct, sorted words and return their token id lists in reverse word order."""
        if sum(map(len, self._gains.values())) > _MAX_GAINS:
            for transition_scores in self._gains.values():
                transition_scores.clear()
        size = max(map(len, words), default=0) + 1
        # Indexed by depth along the current trie path: state transitions, best score and the best path's last piece.
        transitions = [self._states[""][0]] * size
        forward_scores = [0.0] * size
        last_pieces = [""] * size
        has_unique_path = self._model.merges_pairs
        reversed_ids = self._reversed_ids
        ids, offsets, prev_word = [], [0], ""
        for word in words:
            depth = 0
            for prev_word_char, word_char in zip(prev_word, word):
                if prev_word_char != word_char:
                    break
                depth += 1
            for char in word[depth:]:
                transitions[depth + 1], candidates = transitions[depth][char]
                depth += 1
                best_score = -inf
                for length, piece, transition_scores in candidates:
                    score = (
                        forward_scores[depth - length]
                        + transition_scores[last_pieces[depth - length]]
                    )
                    if score > best_score:
                        best_score, last_pieces[depth] = score, piece
                        if has_unique_path:
                            break
                forward_scores[depth] = best_score
            while depth:
                ids += reversed_ids[last_pieces[depth]]
                depth -= len(last_pieces[depth])
            offsets.append(len(ids))
            prev_word = word
        return to_list_array(
            np.array(ids, np.int32)[::-1], len(ids) - np.array(offsets)[::-1]
        )

    def encode_verbatim(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts without normalisation, returning the flattened token ids and per-text offsets."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1], is_boundary[text_offsets] = (
            is_space[1:] > is_space[:-1],
            True,
        )
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        sort_order = pc.sort_indices(dict_encoded.dictionary)
        ids_by_distinct_word = self._walk_trie(
            dict_encoded.dictionary.take(sort_order)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids_by_word = ids_by_distinct_word.take(
            np.argsort(sort_order.to_numpy()[::-1])[dict_encoded.indices.to_numpy()]
        )
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return (
            (ids, offsets)
            if self._model.byte_ids
            else self._join_unknowns(ids, offsets)
        )

    def _join_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens within each text into a single token."""
        is_unknown = ids == self._model.unknown_id
        duplicate_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return np.delete(ids, duplicate_indices), offsets - np.searchsorted(
            duplicate_indices, offsets
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Apply the model's normalisation and encode each text as token ids. Nulls are preserved."""
        marker = _WORD_BOUNDARY_MARKER.encode()
        normalized_texts = [
            self._normalizer.normalize(text).replace(marker, b" ")
            for text in iter_bytes(texts)
        ]
        return to_list_array(*self.encode_verbatim(normalized_texts), texts.is_null())


class Decoder:
    """Decodes batches of token ids within a task."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.large_binary())

    def decode_verbatim(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode flattened token ids into one text per pair of consecutive offsets."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        texts = pc.binary_join(
            to_list_array(self._surfaces.take(valid_ids), offsets),
            pa.scalar(b"", pa.large_binary()),
        )
        return list(iter_strings(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, stripping the leading space if the model adds one. Nulls are preserved."""
        chunks = slice_by_size(list_lengths(id_lists), _MAX_CHUNK_IDS)
        return pa.chunked_array(
            [self._decode_run(id_lists[chunk]) for chunk in chunks], pa.string()
        ).combine_chunks()

    def _decode_run(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._model.unknown_id).to_numpy()
        texts = self.decode_verbatim(ids, lengths_to_offsets(list_lengths(id_lists)))
        prefix = " " if self._model.adds_space else ""
        return pc.if_else(
            id_lists.is_valid(),
            pa.array([text.removeprefix(prefix) for text in texts], pa.string()),
            None,
        )


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text``. Empty text gives an empty array, and null gives null.

    Rows are encoded independently, and strings like ``</s>`` are treated as plain text. With ``verify``, the ids are
    also decoded and ``round_trip`` indicates whether the result matches the input. It is false if normalisation
    changes the text, the model cannot encode a character, or the text contains U+2581, which decodes to a space.
    Other columns pass through unless an output column has the same name. Empty input produces empty output.
    """
    result_schema = (
        "token_ids array<int>, round_trip boolean" if verify else "token_ids array<int>"
    )

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)
        for batch in batches:
            for chunk in slice_by_size(byte_lengths(batch), _MAX_CHUNK_BYTES):
                columns = {"token_ids": encoder.encode(batch[chunk])}
                if verify:
                    columns["round_trip"] = pc.equal(
                        decoder.decode(columns["token_ids"]), batch[chunk]
                    ).fill_null(True)
                yield pa.record_batch(columns).to_struct_array()

    return with_struct_fields(
        docs, F.arrow_udf(encode_texts, result_schema)(F.col("text").cast("string"))
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text`` by decoding ``token_ids``. An empty array gives an empty string, and null gives null.

    Control tokens are dropped, and null or out-of-vocabulary ids are decoded as the unknown token.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model).decode, batches)

    return df.withColumn(
        "text",
        F.arrow_udf(decode_token_ids, "string")(F.col("token_ids").cast("array<long>")),
    )
