"""Match raw province names against the province lookup table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.text import is_missing, normalize_words

# Search URL for a province's offers from the last day, newest first: prefix + slug + suffix.
SEARCH_URL_PREFIX = "https://empleo.example/trabajo/en_"
SEARCH_URL_SUFFIX = "/?diasPublicacion=1&ordenacion=fechaAlta"

_MAX_EDIT_DISTANCE = 2
_MIN_FUZZY_MATCH_LENGTH = 5


def with_search_url(offers: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``slug`` and ``search_url`` by exact match on ``provincia``. Both are null for unmatched rows."""
    url = F.concat(F.lit(SEARCH_URL_PREFIX), "slug", F.lit(SEARCH_URL_SUFFIX))
    province_lookup = provinces.select("provincia", "slug", url.alias("search_url"))
    return offers.join(province_lookup, "provincia", "left").select(
        *offers.columns, "slug", "search_url"
    )


def _build_match_candidates(provinces: DataFrame) -> DataFrame:
    """Build one row per province, match rule and normalized name length that the rule can accept."""
    normalized_name = normalize_words("provincia")
    last_word = F.substring_index(normalized_name, " ", -1)
    province_lookup = provinces.select(
        F.col("provincia").alias("known_provincia"),
        "slug",
        normalized_name.alias("whole"),
        F.when(F.count("*").over(Window.partitionBy(last_word)) == 1, last_word).alias(
            "own_last_word"
        ),
    )

    def build_rule(
        name: str, spelling_col: str, max_edits: int = 0, min_length: int = 0
    ) -> Column:
        return F.struct(
            F.lit(name).alias("match_rule"),
            F.col(spelling_col).alias("spelling"),
            F.lit(max_edits).alias("edits"),
            F.lit(min_length).alias("shortest"),
        )

    rules = F.array(
        build_rule("same", "whole"),
        build_rule("last_word", "own_last_word"),
        build_rule("near", "whole", _MAX_EDIT_DISTANCE, _MIN_FUZZY_MATCH_LENGTH),
    )
    length = F.length("spelling")
    return (
        province_lookup.select(
            "known_provincia", "slug", F.posexplode(rules).alias("precedence", "rule")
        )
        .select("known_provincia", "slug", "precedence", "rule.*")
        .withColumn(
            "length",
            F.explode(F.sequence(length - F.col("edits"), length + F.col("edits"))),
        )
        .filter(F.col("length") >= F.col("shortest"))
    )


def repair_provinces(offers: DataFrame, provinces: DataFrame) -> DataFrame:
    """Map each distinct province value to a ``known_provincia`` using the first applicable ``match_rule``.

    Matching ignores case, accents and punctuation. The rules are 'same' (exact), 'last_word' (last word of exactly
    one name) and 'near' (edit distance up to two). Unmatched values get 'none'. Ties are broken by lowest slug.
    """
    province_counts = (
        offers.filter(~is_missing("provincia"))
        .groupBy("provincia")
        .agg(F.count("*").alias("row_count"))
    )
    distance = F.levenshtein("form", "spelling")
    join_condition = (F.length("form") == F.col("length")) & (
        distance <= F.col("edits")
    )
    best_match = F.min_by(
        F.struct("known_provincia", "match_rule"),
        F.struct("precedence", distance, "slug"),
    )
    return (
        province_counts.withColumn("form", normalize_words("provincia"))
        .join(_build_match_candidates(provinces), join_condition, "left")
        .groupBy("provincia", "row_count")
        .agg(best_match.alias("best"))
        .select("provincia", "best.*", "row_count")
        .fillna("none", "match_rule")
    )
