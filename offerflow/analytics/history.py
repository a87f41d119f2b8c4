"""History that the rolling snapshot does not retain: active intervals and actual or simulated snapshot sizes.

``postings`` are offer rows from any source. Instead of replaying the merges, these reports derive each
offer's active days from its posting dates in a single pass.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.dates import date_range, retention_cutoff
from offerflow.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from offerflow.functions.text import is_missing
from offerflow.operators.offers import get_offer_posting_days, collect_posting_dates
from offerflow.schema import OFFER_KEY, RETENTION_DAYS


def build_active_intervals(
    postings: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return one row per offer and contiguous active interval, ending ``retention_days`` after its last posting."""
    dates = F.col("dates")

    def is_interval_boundary(index: Column) -> Column:
        return F.coalesce(
            F.datediff(F.get(dates, index), F.get(dates, index - 1))
            > retention_days + 1,
            F.lit(True),
        )

    indexes = F.sequence(F.lit(0), F.size(dates) - 1)
    start_indexes = F.filter(indexes, is_interval_boundary).alias("first")
    end_indexes = F.filter(
        indexes, lambda index: is_interval_boundary(index + 1)
    ).alias("last")
    offers = (
        postings.filter(F.col("fecha").isNotNull())
        .groupBy(*OFFER_KEY)
        .agg(collect_posting_dates())
    )
    return offers.select(
        "*", F.inline(F.arrays_zip(start_indexes, end_indexes))
    ).select(
        *OFFER_KEY,
        F.get(dates, "first").alias("first_posted"),
        F.get(dates, "last").alias("last_posted"),
        F.date_add(F.get(dates, "last"), retention_days).alias("live_until"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("posting_days"),
    )


def count_daily_active_offers(
    postings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count active and posted offers per day and province, omitting groups with no active offers."""
    # End each posting's interval before the offer's next posting to avoid double counting.
    interval_end = F.least(
        F.date_add("fecha", RETENTION_DAYS),
        F.date_sub("next_fecha", 1),
        F.lit(last_day),
    )
    intervals = (
        get_offer_posting_days(postings, "provincia")
        .groupBy("provincia", "fecha", interval_end.alias("through"))
        .count()
    )
    return (
        intervals.withColumn(
            "as_of",
            F.explode(
                date_range(F.greatest("fecha", F.lit(first_day)), F.col("through"))
            ),
        )
        .groupBy("as_of", "provincia")
        .agg(
            F.sum("count").alias("live_offers"),
            F.sum(
                F.when(F.col("fecha") == F.col("as_of"), F.col("count")).otherwise(0)
            ).alias("posted_offers"),
        )
    )


def simulate_retention_periods(
    postings: DataFrame, as_of: date, periods: Sequence[int]
) -> DataFrame:
    """For each retention period, count the snapshot rows on ``as_of`` and the reposts before and after expiry."""
    gap = F.datediff("next_fecha", "fecha")

    def build_metrics(retention_days: int) -> Column:
        return F.struct(
            F.lit(retention_days).alias("retention_days"),
            F.count_if(
                gap.isNull()
                & (F.col("fecha") >= retention_cutoff(as_of, retention_days))
            ).alias("snapshot_rows"),
            F.count_if(gap <= retention_days + 1).alias("renewals"),
            F.count_if(gap > retention_days + 1).alias("comebacks"),
        )

    return (
        get_offer_posting_days(postings)
        .agg(F.array(*map(build_metrics, periods)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _compute_snapshot_sizes(ingested: DataFrame, last_day: date) -> DataFrame:
    """Count ingested, unexpired offers. Summed per day, ``size`` is the snapshot size if a merge runs that day."""
    offer_batches = (
        ingested.filter(F.col("fecha") >= retention_cutoff(F.col("batch_date")))
        .groupBy(*fingerprint(*OFFER_KEY), "batch_date")
        .agg(
            F.least(F.date_add(F.max("fecha"), RETENTION_DAYS), F.lit(last_day)).alias(
                "through"
            )
        )
    )
    prior_window = (
        Window.partitionBy(*FINGERPRINT_COLUMNS)
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_start = F.greatest(
        "batch_date", F.date_add(F.max("through").over(prior_window), 1)
    )
    intervals = (
        offer_batches.withColumn("start", interval_start)
        .groupBy("start", "through")
        .count()
    )
    daily_counts = intervals.select(
        F.explode(date_range(F.col("start"), F.col("through"))).alias("as_of"), "count"
    )
    return daily_counts.withColumnRenamed("count", "size")


def compute_daily_merge_counts(
    base: DataFrame, scraped: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each day's incoming row count and the snapshot size before and after merging that day's batches.

    ``base`` is the snapshot as of the day before ``first_day``. Days without rows leave the snapshot unchanged.
    """
    base_date = first_day - timedelta(days=1)
    scraped = scraped.filter(F.col("batch_date").between(first_day, last_day)).select(
        *base.columns, "batch_date"
    )
    date_spine = base.sparkSession.tvf.explode(date_range(first_day, last_day)).toDF(
        "as_of"
    )
    partial_counts = [
        date_spine.withColumns({"size": F.lit(0), "rows_in": F.lit(0)}),
        base.agg(F.lit(base_date).alias("as_of"), F.count("*").alias("size")),
        scraped.groupBy(F.col("batch_date").alias("as_of")).agg(
            F.count("*").alias("rows_in")
        ),
        _compute_snapshot_sizes(
            base.withColumn("batch_date", F.lit(first_day)).unionByName(scraped),
            last_day,
        ),
    ]
    daily_counts = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts)
        .groupBy("as_of")
        .agg(F.sum("size").alias("size"), F.sum("rows_in").alias("rows_in"))
    )
    # There is only one row per day, so an unpartitioned window is safe.
    date_window = Window.orderBy("as_of")
    had_data = F.col("rows_in") > 0
    last_merged_size = F.last(
        F.when(had_data | (F.col("as_of") == base_date), F.col("size")),
        ignorenulls=True,
    ).over(date_window)
    return (
        daily_counts.withColumn("rows_after", last_merged_size)
        .withColumn("rows_before", F.lag("rows_after").over(date_window))
        .filter(F.col("as_of") >= first_day)
        .select(
            "as_of", "rows_before", "rows_in", "rows_after", had_data.alias("had_data")
        )
    )


def summarize_employer_reposts(postings: DataFrame) -> DataFrame:
    """Count offers, reposted offers and reposts per employer, with the exact median repost gap in days."""
    gap = F.datediff("next_fecha", "fecha")
    posting_days = get_offer_posting_days(
        postings.filter(~is_missing("empresa")), "empresa"
    )
    return posting_days.groupBy("empresa").agg(
        F.count_if(gap.isNull()).alias("offers"),
        F.count_if(gap.isNull() & (F.col("posting_days") > 1)).alias("reposted_offers"),
        F.count(gap).alias("reposts"),
        # The aggregation buffer holds one count per distinct gap, so it stays small even for the largest employer.
        F.median(gap).alias("median_gap_days"),
    )
