"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by rotating each letter's vector by
its position and multiplying the three element-wise (binding). A profile is the sum of the trigram vectors of a text
or language (bundling). Each text is assigned the language whose profile has the highest cosine similarity.

Trigrams are weighted by the square root of their count, so a word repeated in a text or a text repeated in the
corpus does not dominate a profile. Texts are never shuffled.
"""

import hashlib
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.llm.arrays import (
    iter_strings,
    slice_by_size,
    lengths_to_offsets,
    byte_lengths,
)
from offerflow.llm.columns import with_struct_fields

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_WINDOW_CHARS = 1 << 18
# Limit the batch size: texts in a batch share one count matrix, which gets sparser with each additional text.
_TEXTS_AT_ONCE = 64
_TRIGRAMS_AT_ONCE = 128
# Lookup table from a byte of a bit-packed vector to its eight +1/-1 components.
_SIGNS = 1 - 2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float32
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained profiles: the sorted ``languages`` and a ``prototypes`` matrix with one row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def _extract_trigrams(window: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and integer IDs of the lowercased trigrams whose middle character is a letter."""
    code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32).astype(np.intp)
    char_counts = np.bincount(code_points)
    symbol_lookup = np.full(len(char_counts), ord(" "))
    is_letter = np.zeros(len(char_counts), bool)
    for char in map(chr, np.flatnonzero(char_counts)):
        if unicodedata.category(char)[0] in "LM":
            symbol_lookup[ord(char)], is_letter[ord(char)] = (
                ord(char.lower()[0]),
                char.isalpha(),
            )
    symbols = symbol_lookup.take(code_points)
    trigram_ids = (
        (symbols[:-2] << 2 * _CODE_POINT_BITS)
        | (symbols[1:-1] << _CODE_POINT_BITS)
        | symbols[2:]
    )
    positions = np.flatnonzero(is_letter.take(code_points[1:-1]))
    return positions, trigram_ids.take(positions)


def count_trigrams(texts: Sequence[str]) -> pd.DataFrame:
    """Return a trigram-by-text count matrix. Characters other than letters and marks are treated as spaces."""
    texts = [unicodedata.normalize("NFC", text) for text in texts]
    joined = f" {' '.join(texts)} "
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])

    def count_window(start: int) -> pd.DataFrame:
        positions, trigram_ids = _extract_trigrams(
            joined[start : start + _WINDOW_CHARS + 2]
        )
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets - start))
        )
        codes, trigrams = pd.factorize(trigram_ids, size_hint=1 << 13)
        counts = np.bincount(
            codes * len(texts) + text_indices, minlength=len(trigrams) * len(texts)
        )
        return pd.DataFrame(counts.reshape(-1, len(texts)), trigrams)

    return reduce(
        partial(pd.DataFrame.add, fill_value=0),
        map(count_window, range(0, len(joined), _WINDOW_CHARS)),
    )


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a bit-packed vector, using XOR for element-wise multiplication."""
    positions = np.arange(3)
    symbols = (trigrams[:, None] >> positions * _CODE_POINT_BITS) & (
        (1 << _CODE_POINT_BITS) - 1
    )
    letters, codes = np.unique(symbols, return_inverse=True)
    hash_bytes = b"".join(
        hashlib.shake_128(chr(letter).encode()).digest(dimensions // 8)
        for letter in letters
    )
    vectors = np.frombuffer(hash_bytes, np.uint8).reshape(len(letters), dimensions // 8)
    return reduce(
        np.bitwise_xor,
        (np.roll(vectors, pos, axis=1)[codes[:, pos]] for pos in positions),
    )


def bundle(
    counts: pd.DataFrame, dimensions: int, dtype: type = np.float32
) -> np.ndarray:
    """Build one profile per column of trigram counts. Weights are rounded to integers so sums are order-independent."""
    packed = _encode_trigrams(counts.index.to_numpy(), dimensions)
    weights = np.rint(4 * np.sqrt(counts.to_numpy(dtype))).T
    profiles = np.zeros((len(weights), dimensions), dtype)
    for start in range(0, len(packed), _TRIGRAMS_AT_ONCE):
        chunk = slice(start, start + _TRIGRAMS_AT_ONCE)
        profiles += weights[:, chunk] @ _SIGNS.take(packed[chunk], axis=0).reshape(
            -1, dimensions
        )
    return profiles


def _split_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    return (
        (language, batch.filter(pc.equal(batch["lang"], language)))
        for language in batch["lang"].unique()
    )


def _count_trigrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["text"]), 16 * _WINDOW_CHARS):
            for language, rows in _split_by_language(batch[chunk]):
                counts = count_trigrams([" ".join(iter_strings(rows["text"]))])[
                    0
                ].astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "trigram": counts.index,
                        "n": counts,
                    }
                )


def _build_partial_profiles(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _split_by_language(batch):
            counts = pd.DataFrame(rows["n"].to_numpy(), rows["trigram"].to_numpy())
            values = bundle(counts, dimensions, np.float64)[0].astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, dimensions),
                    "axis": range(dimensions),
                    "value": values,
                }
            )


def train_profiles(
    labelled_docs: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageProfiles:
    """Train one prototype vector per ``lang`` from the full ``text`` of every row with that label.

    Rows with a null ``lang`` or no letters are ignored, and empty input yields no languages. Only the prototypes
    are collected to the driver. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    if dimensions <= 0 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")
    prototypes = (
        labelled_docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .dropna()
        .mapInArrow(_count_trigrams_by_language, "lang string, trigram long, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(
            partial(_build_partial_profiles, dimensions=dimensions),
            "lang string, axis long, value long",
        )
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .limit(max_languages * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("axis", "ascending")])
    )
    if len(prototypes) > max_languages * dimensions:
        raise ValueError(f"the labels name more than {max_languages} languages")
    languages = tuple(prototypes["lang"].unique().to_pylist())
    return LanguageProfiles(
        languages, prototypes["value"].to_numpy().reshape(-1, dimensions)
    )


def _normalize_profiles(profiles: np.ndarray) -> np.ndarray:
    profiles = profiles.astype(float)
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the predicted language of ``text``, and ``score``, its cosine similarity clipped to [0, 1].

    Rows are classified independently, by text only. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if ``profiles`` is empty. Ties are broken by language name. Long texts are processed in windows
    without truncation. Other columns are preserved unless they share a name with an output column. Empty input
    returns an empty DataFrame.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    prototypes = _normalize_profiles(profiles.prototypes)

    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_size(
                byte_lengths(texts) + _WINDOW_CHARS // _TEXTS_AT_ONCE, _WINDOW_CHARS
            ):
                vectors = _normalize_profiles(
                    bundle(
                        count_trigrams(list(iter_strings(texts[chunk]))),
                        prototypes.shape[1],
                    )
                )
                similarities = np.column_stack(
                    [vectors @ prototypes.T, np.full(len(vectors), -np.inf)]
                ).round(12)
                best_indices = np.where(
                    vectors.any(axis=1), similarities.argmax(axis=1), len(prototypes)
                )
                fields = [
                    pa.array(labels[best_indices], pa.string()),
                    pa.array(similarities.max(axis=1).clip(0, 1)),
                ]
                yield pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return with_struct_fields(
        docs,
        F.arrow_udf(predict_language, "lang_pred string, score double")(
            F.col("text").cast("string")
        ),
    )
