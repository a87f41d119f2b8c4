"""Data quality reports: late and missing batches, crawl failures and drops in field completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.dates import days_late, elapsed_seconds
from offerflow.functions.identity import fingerprint
from offerflow.functions.text import is_missing, is_placeholder, strip
from offerflow.operators.pages import is_failure
from offerflow.schema import OFFER_KEY

PROFILED_FIELDS = [name for name in OFFER_KEY if name != "plataforma"]


def measure_late_batch_loss(scraped: DataFrame) -> DataFrame:
    """For each board, count rows that arrived too late for their daily merge and offers found only in late rows."""
    offers = (
        scraped.withColumn("delay", days_late())
        .groupBy("plataforma", *fingerprint(*OFFER_KEY))
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("delay") > 0).alias("late"),
            F.max("delay").alias("delay"),
        )
    )
    return offers.groupBy("plataforma").agg(
        F.sum("copies").alias("row_count"),
        F.sum("late").alias("late_rows"),
        F.greatest(F.max("delay"), F.lit(0)).alias("max_delay_days"),
        F.count("*").alias("offers"),
        F.count_if(F.col("late") == F.col("copies")).alias("lost_offers"),
    )


def find_batch_gaps(scraped: DataFrame, boards: DataFrame) -> DataFrame:
    """Find each board's date ranges with no batches, between the first and last batch date across all boards."""
    batch_dates = (
        scraped.select("plataforma", "batch_date")
        .distinct()
        .join(boards, "plataforma", "left_semi")
    )
    # Give each board sentinel dates just outside the overall range to detect leading and trailing gaps.
    bounds = scraped.agg(
        F.array(F.date_sub(F.min("batch_date"), 1), F.date_add(F.max("batch_date"), 1))
    )
    sentinel_date = F.explode_outer("ends").alias("batch_date")
    sentinels = boards.withColumn("ends", bounds.scalar()).select(
        "plataforma", sentinel_date
    )
    next_batch_date = F.lead("batch_date").over(
        Window.partitionBy("plataforma").orderBy("batch_date")
    )
    gaps = batch_dates.unionByName(sentinels).select(
        "plataforma",
        F.date_add("batch_date", 1).alias("gap_start"),
        F.date_sub(next_batch_date, 1).alias("gap_end"),
        (F.datediff(next_batch_date, "batch_date") - 1).alias("gap_days"),
    )
    return gaps.filter(F.col("gap_days") > 0)


def crawl_health(responses: DataFrame) -> DataFrame:
    """Report crawls, responses, failures, requested and never-loaded pages, and the longest crawl per board and day."""
    group_columns = ("plataforma", "crawl_date")
    sums = [F.sum(name).alias(name) for name in ("responses", "failures")]
    pages = responses.groupBy(*group_columns, "crawl_id", "url").agg(
        F.count("*").alias("responses"),
        F.count_if(is_failure()).alias("failures"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    crawls = pages.groupBy(*group_columns, "crawl_id").agg(
        *sums,
        F.count("*").alias("pages_asked"),
        F.count_if(F.col("failures") == F.col("responses")).alias("pages_lost"),
        elapsed_seconds(F.min("first_fetch"), F.max("last_fetch")).alias("seconds"),
    )
    return crawls.groupBy(*group_columns).agg(
        F.count("*").alias("crawls"),
        *sums,
        F.sum("pages_asked").alias("pages_asked"),
        F.sum("pages_lost").alias("pages_lost"),
        F.max("seconds").alias("longest_crawl_seconds"),
    )


def profile_field_completeness(scraped: DataFrame) -> DataFrame:
    """Count null, blank, placeholder and populated rows, and distinct populated values, per board and field."""
    value_counts = (
        scraped.unpivot("plataforma", PROFILED_FIELDS, "field_name", "raw")
        .groupBy("plataforma", "field_name", strip("raw").alias("value"))
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts.groupBy("plataforma", "field_name").agg(
        count_rows_where(F.col("value").isNull()).alias("null_rows"),
        count_rows_where(F.col("value") == "").alias("blank_rows"),
        count_rows_where(is_placeholder("value")).alias("placeholder_rows"),
        count_rows_where(~is_missing("value")).alias("filled_rows"),
        F.count_if(~is_missing("value")).alias("distinct_values"),
    )


def detect_layout_drift(
    scraped: DataFrame, lookback_days: int = 7, min_rows: int = 5
) -> DataFrame:
    """Find days when a board's fill rate for a field was below half its rate over the previous ``lookback_days``."""
    daily_counts = scraped.groupBy("plataforma", "batch_date").agg(
        F.count("*").alias("day_rows"),
        *[F.count_if(~is_missing(name)).alias(name) for name in PROFILED_FIELDS],
    )
    date_window = Window.partitionBy("plataforma", "field_name").orderBy(
        F.unix_date("batch_date")
    )
    lookback_window = date_window.rangeBetween(-lookback_days, -1)
    with_baseline = (
        daily_counts.unpivot(
            ["plataforma", "batch_date", "day_rows"],
            PROFILED_FIELDS,
            "field_name",
            "filled",
        )
        .withColumn("prior_rows", F.sum("day_rows").over(lookback_window))
        .withColumn("prior_filled", F.sum("filled").over(lookback_window))
    )

    def multiply_as_decimal(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    has_drift = multiply_as_decimal("filled", "prior_rows") * 2 < multiply_as_decimal(
        "prior_filled", "day_rows"
    )
    return with_baseline.filter(
        (F.col("day_rows") >= min_rows) & (F.col("prior_rows") >= min_rows) & has_drift
    ).select(
        "plataforma",
        "batch_date",
        "field_name",
        "day_rows",
        (F.col("filled") / F.col("day_rows")).alias("day_share"),
        (F.col("prior_filled") / F.col("prior_rows")).alias("prior_share"),
    )
