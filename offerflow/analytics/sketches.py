"""Approximate aggregations using bounded-size sketches, which avoid shuffling every distinct value."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.functions.columns import with_pushdown_barrier
from offerflow.functions.dates import date_range, retention_cutoff
from offerflow.functions.identity import fingerprint
from offerflow.functions.text import is_missing, normalize_words
from offerflow.schema import BINARY, DATE, OFFER_KEY, RETENTION_DAYS, STRING, struct_of

DAILY_SKETCH_SCHEMA = struct_of(
    plataforma=STRING, fecha=DATE, offers=BINARY, employers=BINARY
)

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# With this many tracked titles, the frequent-items sketch has a count error of at most 3.5 / 16,384 of all rows.
_MAX_TRACKED_TITLES = 10_000
_MERGE_GROUPS = 64


def build_daily_sketches(postings: DataFrame) -> DataFrame:
    """Build HLL sketches of offers and employers per board and posting date. Overlapping sketches merge safely."""
    offer_hash, _ = fingerprint(*OFFER_KEY)
    return (
        postings.filter(F.col("fecha").isNotNull())
        .groupBy("plataforma", "fecha")
        .agg(
            F.hll_sketch_agg(offer_hash, _REGISTER_BITS).alias("offers"),
            F.hll_sketch_agg(
                F.when(~is_missing("empresa"), F.col("empresa")), _REGISTER_BITS
            ).alias("employers"),
        )
    )


def estimate_active_counts(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate active offers and employers per day and board from ``build_daily_sketches``. A null board means 'all'."""

    def estimate_distinct(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))

    last_active_day = F.least(F.date_add("fecha", RETENTION_DAYS), F.lit(last_day))
    active_days = date_range(F.greatest("fecha", F.lit(first_day)), last_active_day)
    return (
        sketches.filter(F.col("fecha").between(retention_cutoff(first_day), last_day))
        .withColumn("as_of", F.explode(active_days))
        .withColumn("plataforma", F.explode(F.array("plataforma", F.lit(None))))
        .groupBy("as_of", "plataforma")
        .agg(
            estimate_distinct("offers").alias("live_offers"),
            estimate_distinct("employers").alias("employers"),
        )
    )


def estimate_top_titles(scraped: DataFrame) -> DataFrame:
    """Return the most frequent normalized titles, with ``postings`` accurate to 0.1% of all rows that have a title.

    Titles in at least 1/500 of those rows are always included, and titles in fewer than 1/1000 never are.
    """
    titles = scraped.select(
        with_pushdown_barrier(normalize_words("oferta_empleo")).alias("title_form")
    )
    titles = titles.filter(F.col("title_form") != "")
    max_tracked = F.lit(_MAX_TRACKED_TITLES)
    # Merge the per-task sketches in two stages so that no single task has to read them all.
    partial_sketches = titles.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("title_form"), max_tracked
        ).alias("summary"),
        F.count("*").alias("total"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), max_tracked
    )
    # Group by a constant so that empty input returns no rows. A global aggregate would fail with no sketches.
    estimates = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, F.lit(1000)).alias(
            "leaders"
        ),
        F.sum("total").alias("total"),
    )
    # The threshold is midway between 1/1000 and 1/500, so the margin on each side exceeds the sketch error.
    is_frequent = F.col("count") * 2000 >= F.col("total") * 3
    top_titles = estimates.select("total", F.inline("leaders")).filter(is_frequent)
    return top_titles.select(
        F.col("item").alias("title_form"), F.col("count").alias("postings")
    )
