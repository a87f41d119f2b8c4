"""String helpers for trimming, placeholder handling, accent folding and tokenization."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from offerflow.functions.columns import ColumnOrName, as_column
from offerflow.schema import NO_DATA, NO_DATA_LIST_MODE, STRING


def _build_ascii_folding_map() -> dict[str, str]:
    """Map each character that decomposes to an ASCII letter to that letter in lowercase."""
    characters = map(chr, range(ord("\N{ANGSTROM SIGN}") + 1))
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0].lower() for char in characters
    }
    return {
        char: base
        for char, base in base_chars.items()
        if base != char and "a" <= base <= "z"
    }


_ASCII_FOLDING_MAP = _build_ascii_folding_map()


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would remove only the ASCII space."""
    return F.regexp_extract(text, r"(?sU)\A\s*+(.*\S)?", 1)


def remove_substrings(text: ColumnOrName, *substrings: str) -> Column:
    """Remove every occurrence of each substring, in the order given."""
    text = as_column(text)
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def part(text: ColumnOrName, separator: str, position: int) -> Column:
    """Split on ``separator`` and return the token at the 1-based ``position``, or '' if out of range.

    Equivalent to ``split_part``, but avoids compiling a regex for every row.
    """
    padded = F.concat(text, F.lit(separator * position))
    return F.substring_index(
        F.substring_index(padded, separator, position), separator, -1
    )


def fill_null_with_placeholder(text: ColumnOrName) -> Column:
    """Replace null with the ``NO_DATA`` placeholder."""
    return F.coalesce(text, F.lit(NO_DATA))


def is_placeholder(text: ColumnOrName) -> Column:
    """Check whether the text is either spelling of the placeholder."""
    return as_column(text).isin(NO_DATA, NO_DATA_LIST_MODE)


def is_missing(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or a placeholder. Never returns null."""
    return F.coalesce(as_column(text).isin("", NO_DATA, NO_DATA_LIST_MODE), F.lit(True))


def _strip_combining_marks(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    decomposed = pc.utf8_normalize(encoded.dictionary, form="NFD")
    return pc.replace_substring_regex(decomposed, r"\p{Mn}", "").take(encoded.indices)


def fold_accents(text: ColumnOrName) -> Column:
    """Decompose to NFD and drop non-spacing marks. Uses an Arrow UDF because Spark has no NFD normalization."""
    return F.arrow_udf(_strip_combining_marks, STRING)(text)


def words(text: ColumnOrName) -> Column:
    """Tokenize into runs of a-z and 0-9 after folding accents and case. Null text gives an empty array.

    Only letters with an ASCII base can be part of a token, so a translation table is used instead of NFD.
    """
    folded = F.translate(
        F.coalesce(text, F.lit("")),
        "".join(_ASCII_FOLDING_MAP),
        "".join(_ASCII_FOLDING_MAP.values()),
    )
    return F.regexp_extract_all(
        F.regexp_replace(folded, r"\p{Mn}", ""), F.lit("[a-z0-9]+"), 0
    )


def normalize_words(text: ColumnOrName) -> Column:
    """Normalize text to lowercase words separated by single spaces, without accents or punctuation."""
    return F.array_join(words(text), " ")


def employer_form(name: ColumnOrName) -> Column:
    """Apply ``normalize_words`` to an employer name and drop one trailing legal suffix or logo file extension."""
    return F.regexp_replace(normalize_words(name), r" (?:s l|s a|sl|sa|png)\z", "")


def phrases(tokens: ColumnOrName, max_length: int) -> Column:
    """Return the distinct n-grams of 1 to ``max_length`` tokens, each joined by single spaces."""

    def build_ngrams(length: int) -> Column:
        return F.transform(
            tokens,
            lambda _, index: F.array_join(F.slice(tokens, index + 1, length), " "),
        )

    return F.array_distinct(
        F.concat(tokens, *map(build_ngrams, range(2, max_length + 1)))
    )
