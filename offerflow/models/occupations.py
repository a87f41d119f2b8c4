"""Classification of free-text job titles into occupations, without a predefined taxonomy.

Employers add qualifiers such as seniority, sector, shift or a code to a title, and each variant is rarer than the
base title. An offer's occupation is therefore the phrase in its title that most often appears as a complete title.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.functions.columns import most_frequent
from offerflow.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from offerflow.functions.skills import skill_set
from offerflow.functions.text import phrases, strip, normalize_words
from offerflow.operators.offers import deduplicate_offers
from offerflow.operators.shuffles import (
    repartition_for_explode,
    join_skewed,
    disable_broadcast,
)
from offerflow.schema import NO_DATA
from offerflow.sources.workspace import materialize

# Titles are indexed by phrases of up to this many words. This affects performance only, never the result.
_MAX_PHRASE_WORDS = 6
_SCORE_PENALTY_PER_WORD = 3
# A skill or word votes for an occupation only if at least this percentage of its classified offers have it.
_MIN_VOTE_PERCENT = 50


def _score_titles(offers: DataFrame) -> DataFrame:
    """Return each title ``form`` with its ``count``, most frequent spelling (``occupation``) and score (``claim``)."""
    word_count = F.size(F.split("form", " "))
    return (
        offers.filter(F.col("form") != "")
        .groupBy(*FINGERPRINT_COLUMNS, "form", strip("oferta_empleo").alias("spelling"))
        .count()
        .groupBy(*FINGERPRINT_COLUMNS, "form")
        .agg(
            F.sum("count").alias("count"),
            most_frequent("spelling", "count").alias("occupation"),
            # Penalise each extra word, or sampling noise would split a rare occupation by seniority.
            (F.sum("count") / F.pow(_SCORE_PENALTY_PER_WORD, word_count)).alias(
                "claim"
            ),
        )
    )


def _find_contained_titles(titles: DataFrame) -> DataFrame:
    """Pair each title with every title it contains, of any length, as a ``name`` struct.

    Each name's rarest short phrase is the blocking key, so only titles with that phrase are checked.
    """
    phrase = F.explode(phrases("words", _MAX_PHRASE_WORDS)).alias("phrase")
    phrase_index = (
        repartition_for_explode(titles, *FINGERPRINT_COLUMNS)
        .withColumn("words", F.split("form", " "))
        .select(*FINGERPRINT_COLUMNS, phrase)
    )
    phrase_index = materialize(
        phrase_index.select(*FINGERPRINT_COLUMNS, F.xxhash64("phrase").alias("phrase")),
        "phrases",
    )
    phrase_counts = join_skewed(
        phrase_index, phrase_index.groupBy("phrase").count(), ["phrase"]
    )
    rarest_phrases = phrase_counts.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min_by("phrase", "count").alias("phrase")
    )
    name_struct = F.struct("form", "occupation", "claim").alias("name")
    candidate_names = rarest_phrases.join(titles, list(FINGERPRINT_COLUMNS)).select(
        "phrase", name_struct
    )
    candidate_pairs = disable_broadcast(
        phrase_index.join(candidate_names, "phrase")
    ).join(titles, list(FINGERPRINT_COLUMNS))
    return candidate_pairs.filter(
        F.contains(
            *[F.format_string(" %s ", form_col) for form_col in ("form", "name.form")]
        )
    )


def _classify_by_title(offers: DataFrame, min_offers: int) -> DataFrame:
    """Map each title fingerprint to an ``occupation``, keeping occupations with at least ``min_offers`` offers."""
    classified = (
        _find_contained_titles(materialize(_score_titles(offers), "titles"))
        .select(*FINGERPRINT_COLUMNS, "count", "name.occupation", "name.claim")
        .groupBy(*FINGERPRINT_COLUMNS, "count")
        .agg(most_frequent("occupation", "claim").alias("occupation"))
    )
    classified = materialize(classified, "named-titles")
    frequent_occupations = (
        classified.groupBy("occupation")
        .agg(F.sum("count").alias("offers"))
        .filter(F.col("offers") >= min_offers)
    )
    return join_skewed(
        classified.drop("count"), frequent_occupations, ["occupation"], "left_semi"
    )


def _classify_by_similarity(offers: DataFrame) -> DataFrame:
    """Infer the ``likeliest`` occupation of unclassified offers by a weighted vote of their skills and title words."""
    token = F.explode(
        F.array_remove(F.array_union(skill_set(), F.split("form", " ")), "")
    )
    offer_tokens = disable_broadcast(
        offers.select("offer_id", "occupation", token.alias("trait"))
    )
    # Use integer weights so that summation order cannot affect ties.
    percent = F.floor(100 * F.max("count") / (F.sum("count") + 1))
    votes = (
        offer_tokens.filter(F.col("occupation").isNotNull())
        .groupBy("trait", "occupation")
        .count()
        .groupBy("trait")
        .agg(
            most_frequent("occupation", "count").alias("vote"), percent.alias("weight")
        )
        .filter(F.col("weight") >= _MIN_VOTE_PERCENT)
    )
    return (
        join_skewed(offer_tokens.filter(F.col("occupation").isNull()), votes, ["trait"])
        .groupBy("offer_id", "vote")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("offer_id")
        .agg(most_frequent("vote", "weight").alias("likeliest"))
    )


def assign_occupations(scraped: DataFrame, min_offers: int = 3) -> DataFrame:
    """Assign each offer an ``occupation`` and a ``basis``: 'title', 'likeness' (to classified offers) or 'none'.

    Occupations with fewer than ``min_offers`` offers are too rare to be useful as a filter and are not assigned.
    """
    offers = deduplicate_offers(scraped, "oferta_empleo", "requisitos").select(
        "offer_id",
        "oferta_empleo",
        "requisitos",
        normalize_words("oferta_empleo").alias("form"),
    )
    # Titles are keyed by fingerprint wherever they are exploded into one row per phrase.
    offers = materialize(offers.select("*", *fingerprint("form")), "occupation-offers")
    classified = offers.join(
        materialize(_classify_by_title(offers, min_offers), "occupations"),
        list(FINGERPRINT_COLUMNS),
        "left",
    )
    by_title = F.col("occupation")
    by_similarity = F.col("likeliest")
    basis = (
        F.when(by_title.isNotNull(), "title")
        .when(by_similarity.isNotNull(), "likeness")
        .otherwise("none")
    )
    return classified.join(
        _classify_by_similarity(classified), "offer_id", "left"
    ).select(
        "offer_id",
        "oferta_empleo",
        F.coalesce(by_title, by_similarity, F.lit(NO_DATA)).alias("occupation"),
        basis.alias("basis"),
    )
