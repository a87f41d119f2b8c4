"""Job market reports for the dashboard: counts, keyword search, top employers and cross-posted jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.functions.columns import with_pushdown_barrier
from offerflow.functions.text import is_missing, strip, normalize_words, words
from offerflow.operators.offers import deduplicate_offers
from offerflow.operators.ranking import top_n_per_group
from offerflow.schema import NO_DATA

DASHBOARD_FILTERS = ("plataforma", "provincia", "modalidad", "tipo_contrato")


def compute_dashboard_counts(snapshot: DataFrame) -> DataFrame:
    """Return offer and employer counts and the latest date per filter combination. A null filter means 'all'."""

    def fill_missing(name: str) -> Column:
        return F.when(is_missing(name), NO_DATA).otherwise(F.col(name)).alias(name)

    group_columns = (*DASHBOARD_FILTERS, "empresa")
    stripped = snapshot.withColumns({name: strip(name) for name in group_columns})
    # Pre-aggregate at the finest grain, because the cube expands each input row into sixteen.
    preaggregated = stripped.groupBy(*map(fill_missing, group_columns)).agg(
        F.count("*").alias("offers"), F.max("fecha").alias("fecha")
    )
    return preaggregated.cube(*DASHBOARD_FILTERS).agg(
        F.sum("offers").alias("offers"),
        F.count_distinct(F.nullif("empresa", F.lit(NO_DATA))).alias("employers"),
        F.max("fecha").alias("newest_fecha"),
    )


def search_offers(scraped: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return one row per query and offer whose title and requirements together contain every query word.

    Matching ignores case and accents. It runs during the scan, so only matching rows are shuffled.
    """

    def match_query(query: str) -> Column:
        return F.when(F.size(F.array_except(words(F.lit(query)), "words")) == 0, query)

    matches = (
        scraped.withColumn(
            "words",
            with_pushdown_barrier(
                words(F.concat_ws(" ", "oferta_empleo", "requisitos"))
            ),
        )
        .withColumn(
            "search_text",
            F.explode(F.array(*map(match_query, queries)).cast("array<string>")),
        )
        .filter(F.col("search_text").isNotNull())
    )
    offers = deduplicate_offers(matches, "search_text", "oferta_empleo")
    return offers.select("search_text", "offer_id", "oferta_empleo", "newest_fecha")


def get_top_employers(
    scraped: DataFrame, provinces: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top employers by distinct offers in each known province, with their share of its offers."""
    with_employer = scraped.filter(~is_missing(strip("empresa")))
    counts = (
        deduplicate_offers(with_employer, "provincia", "empresa")
        .groupBy(
            strip("provincia").alias("provincia"), strip("empresa").alias("empresa")
        )
        .agg(F.count("*").alias("offers"))
    )
    # Aggregate and join, because a window sum would send all of a province's rows to one task.
    totals = counts.groupBy("provincia").agg(F.sum("offers").alias("total"))
    return (
        top_n_per_group(counts, ["provincia"], [F.desc("offers"), "empresa"], top_n)
        .join(totals, "provincia")
        .join(provinces.select("provincia"), "provincia")
        .select(
            "provincia",
            "place",
            "empresa",
            "offers",
            (F.col("offers") / F.col("total")).alias("offer_share"),
        )
    )


def find_cross_board_offers(scraped: DataFrame) -> DataFrame:
    """Find cross-posted jobs by normalized title, employer and province, and the board that listed each first."""
    match_keys = {
        "title_form": "oferta_empleo",
        "employer_form": "empresa",
        "province_form": "provincia",
    }
    postings = scraped.filter(F.col("fecha").isNotNull())
    for key_column, source_column in match_keys.items():
        postings = postings.filter(~is_missing(source_column)).withColumn(
            key_column, with_pushdown_barrier(normalize_words(source_column))
        )
        postings = postings.filter(F.col(key_column) != "")
    per_board = postings.groupBy(*match_keys, "plataforma").agg(
        F.min("fecha").alias("first"), F.max("fecha").alias("last")
    )
    jobs = per_board.groupBy(*match_keys).agg(
        F.count("*").alias("board_count"),
        F.min(F.struct("first", "plataforma"))["plataforma"].alias("first_board"),
        F.min("first").alias("first_posted"),
        F.max("last").alias("last_posted"),
    )
    return jobs.filter(F.col("board_count") > 1)
