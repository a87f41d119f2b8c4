"""Skill demand and co-occurrence reports. Offers are deduplicated, so repeated scrapes count once."""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from offerflow.functions.skills import SKILL_SEPARATOR, skills_prefilter
from offerflow.operators.graphs import page_rank
from offerflow.operators.offers import deduplicate_offers, with_skills
from offerflow.operators.shuffles import repartition_for_explode
from offerflow.sources.workspace import materialize


def compute_weekly_demand(scraped: DataFrame) -> DataFrame:
    """Return each skill's weekly offer count, its share of offers with skills, and the previous week's count.

    Weeks start on Monday.
    """
    dated = scraped.filter(F.col("fecha").isNotNull() & skills_prefilter())
    with_week = dated.withColumn("week_start", F.date_sub("fecha", F.weekday("fecha")))
    offers = with_skills(deduplicate_offers(with_week, "week_start", "requisitos"))
    counts = (
        offers.select(
            "week_start", F.posexplode("skills").alias("index", "skill")
        ).groupBy("week_start", "skill")
        # Each offer has exactly one skill at index 0, so counting those gives the weekly total in the same pass.
        .agg(
            F.count("*").alias("offers"),
            F.count_if(F.col("index") == 0).alias("firsts"),
        )
    )
    counts = materialize(counts, "weekly-skills")
    totals = counts.groupBy("week_start").agg(F.sum("firsts").alias("total"))
    prior_week_window = (
        Window.partitionBy("skill")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return counts.join(totals, "week_start").select(
        "week_start",
        "skill",
        "offers",
        (F.col("offers") / F.col("total")).alias("offer_share"),
        F.coalesce(F.sum("offers").over(prior_week_window), F.lit(0)).alias(
            "previous_offers"
        ),
    )


def _aggregate_skill_lists(scraped: DataFrame) -> DataFrame:
    """Count ``offers`` per distinct ``skills`` list, so that identical lists are exploded only once."""
    offers = with_skills(
        deduplicate_offers(scraped.filter(skills_prefilter()), "requisitos")
    )
    return offers.groupBy("skills").agg(F.count("*").alias("offers"))


def _count_offers(skill_lists: DataFrame) -> int:
    return skill_lists.agg(F.sum("offers")).first()[0] or 0


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset (``bundle``) with each of the remaining ``skills`` in its offer's list."""
    return itemsets.select("*", F.posexplode("skills").alias("index", "skill")).select(
        F.array_append("bundle", F.col("skill")).alias("bundle"),
        F.slice("skills", F.col("index") + 2, F.size("skills")).alias("skills"),
        "offers",
    )


def _build_singleton_itemsets(skill_lists: DataFrame) -> DataFrame:
    return _extend_itemsets(
        skill_lists.withColumn("bundle", F.array().cast("array<string>"))
    )


def _count_itemset_support(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy("bundle").agg(F.sum("offers").alias("offers"))


def _prune_skill_lists(skill_lists: DataFrame, singletons: DataFrame) -> DataFrame:
    """Keep only the skills in ``singletons``, then merge lists that become identical."""
    exploded = skill_lists.select(
        *fingerprint("skills"), "offers", "skills"
    ).withColumn("skill", F.explode("skills"))
    return (
        exploded.join(
            singletons.select(F.col("bundle")[0].alias("skill")), "skill", "left_semi"
        )
        .groupBy(*FINGERPRINT_COLUMNS, "offers")
        .agg(F.sort_array(F.collect_list("skill")).alias("skills"))
        .groupBy("skills")
        .agg(F.sum("offers").alias("offers"))
    )


def _mine_frequent_itemsets(
    skill_lists: DataFrame, min_offers: int, max_size: int
) -> list[DataFrame]:
    """Return one DataFrame of frequent itemsets for each size from 1 to ``max_size``.

    As in Apriori, only frequent itemsets are extended, and only with frequent skills. This avoids enumerating
    every subset of a long list.
    """

    def find_frequent(itemsets: DataFrame) -> DataFrame:
        return materialize(
            _count_itemset_support(itemsets).filter(F.col("offers") >= min_offers),
            "bundles",
        )

    levels = [find_frequent(_build_singleton_itemsets(skill_lists))]
    itemsets = _build_singleton_itemsets(
        materialize(
            repartition_for_explode(
                _prune_skill_lists(skill_lists, levels[0]), "skills"
            ),
            "skill-lists",
        )
    )
    while len(levels) < max_size:
        candidates = _extend_itemsets(itemsets)
        levels.append(find_frequent(candidates))
        itemsets = candidates.join(levels[-1].select("bundle"), "bundle", "left_semi")
    return levels


def skill_pairs(scraped: DataFrame, min_offers: int = 5) -> DataFrame:
    """Return skill pairs that co-occur in at least ``min_offers`` offers, with their ``lift``."""
    skill_lists = materialize(_aggregate_skill_lists(scraped), "skill-lists")
    singletons, pairs = _mine_frequent_itemsets(skill_lists, min_offers, 2)
    first = F.col("bundle")[0]
    second = F.col("bundle")[1]
    pairs = pairs.select(
        first.alias("skill_a"),
        second.alias("skill_b"),
        F.col("offers").alias("both_offers"),
    )
    for side in "ab":
        skill_counts = singletons.select(
            first.alias(f"skill_{side}"), F.col("offers").alias(f"{side}_offers")
        )
        pairs = pairs.join(skill_counts, f"skill_{side}")
    lift = (
        F.col("both_offers")
        * float(_count_offers(skill_lists))
        / (F.col("a_offers").cast("double") * F.col("b_offers"))
    )
    return pairs.select(
        "skill_a", "skill_b", "both_offers", "a_offers", "b_offers", lift.alias("lift")
    )


def find_frequent_skill_sets(
    scraped: DataFrame,
    max_size: int = 4,
    min_offers: int = 5,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find all itemsets of two to ``max_size`` skills that meet both ``min_offers`` and ``min_support``."""
    skill_lists = materialize(_aggregate_skill_lists(scraped), "skill-lists")
    total_offers = _count_offers(skill_lists)
    levels = _mine_frequent_itemsets(
        skill_lists, max(min_offers, ceil(total_offers * min_support)), max_size
    )
    return reduce(DataFrame.unionByName, levels[1:]).select(
        F.array_join("bundle", SKILL_SEPARATOR).alias("bundle"),
        F.size("bundle").alias("skill_count"),
        "offers",
        (F.col("offers") / total_offers).alias("support"),
    )


def compute_skill_page_rank(scraped: DataFrame) -> DataFrame:
    """Compute PageRank on the skill co-occurrence graph, weighting edges by the number of offers with both skills."""
    pairs = _count_itemset_support(
        _extend_itemsets(
            _build_singleton_itemsets(
                repartition_for_explode(_aggregate_skill_lists(scraped), "skills")
            )
        )
    )
    itemset = F.col("bundle")
    edges = pairs.select(
        itemset[0].alias("source"),
        itemset[1].alias("target"),
        F.col("offers").alias("weight"),
    )
    return page_rank(edges).withColumnRenamed("node", "skill")
