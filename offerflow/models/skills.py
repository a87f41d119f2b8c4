"""Suggest skills for offers that list none.

The model is a decision list. Each title unigram or bigram (``cue``) maps to the skills most frequently listed
with it, and an offer is assigned the skills of its n-gram with the highest training hit rate.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from offerflow.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from offerflow.functions.skills import skill_set
from offerflow.functions.text import phrases, words
from offerflow.operators.offers import deduplicate_offers
from offerflow.operators.ranking import top_n_per_group
from offerflow.operators.shuffles import join_skewed, disable_broadcast
from offerflow.schema import DOUBLE, STRING, struct_of
from offerflow.sources.workspace import materialize

MAX_SUGGESTIONS = 5
MODEL_SCHEMA = struct_of(cue=STRING, hit_rate=DOUBLE, skills=ArrayType(STRING))

# Matches every title, so it maps to the most frequent skills overall.
_FALLBACK_NGRAM = ""
# Added to the hit rate's denominator so that rare n-grams do not rank first by chance.
_SMOOTHING_COUNT = 10


def _title_ngrams() -> Column:
    return phrases("words", 2)


def extract_features(scraped: DataFrame) -> DataFrame:
    """Return one row per offer with its title tokens (``words``, digits removed) and its ``skills``."""
    title = F.regexp_replace("oferta_empleo", "[0-9]+", " ")
    offers = deduplicate_offers(scraped, "oferta_empleo", "requisitos")
    return offers.select(
        "offer_id",
        "first_seen",
        words(title).alias("words"),
        skill_set().alias("skills"),
    )


def train(offers: DataFrame, path: str) -> None:
    """Train on the featurized offers that list skills, and save the model as a Parquet table."""
    counts = (
        offers.filter(F.size("skills") > 0)
        .select(
            "skills",
            F.explode(F.array_append(_title_ngrams(), _FALLBACK_NGRAM)).alias("cue"),
        )
        .select("cue", F.posexplode("skills").alias("index", "skill"))
        .groupBy("cue", "skill")
        # Every offer has exactly one skill at index 0, so summing these per n-gram gives its offer count.
        .agg(
            F.count("*").alias("hits"), F.count_if(F.col("index") == 0).alias("firsts")
        )
    )
    counts = materialize(counts, "cues")
    ranked_skills = F.sort_array(F.collect_list(F.struct("place", "skill")))["skill"]
    top_skills = (
        top_n_per_group(counts, ["cue"], [F.desc("hits"), "skill"], MAX_SUGGESTIONS)
        .groupBy("cue")
        .agg(F.sum("hits").alias("hits"), ranked_skills.alias("skills"))
    )
    fallback_skills = (
        top_skills.filter(F.col("cue") == _FALLBACK_NGRAM).select("skills").scalar()
    )
    model = top_skills.join(
        counts.groupBy("cue").agg(F.sum("firsts").alias("offers")), "cue"
    ).select(
        "cue",
        (F.col("hits") / (F.col("offers") + _SMOOTHING_COUNT)).alias("hit_rate"),
        F.slice(F.array_union("skills", fallback_skills), 1, MAX_SUGGESTIONS).alias(
            "skills"
        ),
    )
    model.write.parquet(path)


def score(offers: DataFrame, path: str) -> DataFrame:
    """Apply the saved model to featurized offers, returning five ``skill`` rows per offer, ranked by ``place``."""
    model = offers.sparkSession.read.schema(MODEL_SCHEMA).parquet(path)
    # Look up each distinct title once, keying its exploded n-gram rows by the title's fingerprint.
    titles = offers.select("offer_id", "words", *fingerprint("words"))
    rule = F.struct("hit_rate", "cue", "skills")
    title_rules = (
        disable_broadcast(
            titles.drop("offer_id")
            .distinct()
            .select(*FINGERPRINT_COLUMNS, F.explode(_title_ngrams()).alias("cue"))
        )
        .join(model, "cue")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.max(rule).alias("rule"))
    )
    # The fallback n-gram would be a hot join key, so compare its single rule after the join.
    best_rule = F.greatest(
        "rule", model.filter(F.col("cue") == _FALLBACK_NGRAM).select(rule).scalar()
    )
    predictions = join_skewed(titles, title_rules, FINGERPRINT_COLUMNS, "left").select(
        "offer_id", best_rule["skills"].alias("skills")
    )
    exploded = predictions.select(
        "offer_id", F.posexplode("skills").alias("index", "skill")
    )
    return exploded.select("offer_id", (F.col("index") + 1).alias("place"), "skill")


def suggest_skills(scraped: DataFrame, train_cutoff: date, path: str) -> DataFrame:
    """Train on offers first seen before ``train_cutoff``, and suggest skills for all offers not used in training."""
    offers = materialize(extract_features(scraped), "titled-offers")
    is_before_cutoff = F.col("first_seen") < train_cutoff
    train(offers.filter(is_before_cutoff), path)
    return score(offers.filter(~is_before_cutoff | (F.size("skills") == 0)), path)
