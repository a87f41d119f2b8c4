"""Monitoring queries for ingestion health and snapshot history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerflow.analytics import history, logs, quality, sketches
from offerflow.plans import period
from offerflow.sources.tables import Tables
from offerflow.sources.versioned import VersionedTable
from offerflow.sources.workspace import new_temp_path

RETENTION_CHOICES = (7, 14, 21, 28, 35)


def refresh_counts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = period.FIRST_DAY,
    last_day: date = period.LAST_DAY,
) -> DataFrame:
    """Return each day's incoming row count and the snapshot row counts before and after the merge."""
    tables = Tables(spark, data_dir)
    return history.compute_daily_merge_counts(
        tables.read("base_snapshot"), tables.read("scraped_offers"), first_day, last_day
    )


def offer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous intervals during which each offer was active."""
    return history.build_active_intervals(Tables(spark, data_dir).postings())


def live_offers_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = period.FIRST_DAY,
    last_day: date = period.LAST_DAY,
) -> DataFrame:
    """Count active and posted offers per province and day."""
    return history.count_daily_active_offers(
        Tables(spark, data_dir).postings(), first_day, last_day
    )


def approx_live_offers(
    spark: SparkSession,
    data_dir: str,
    first_day: date = period.FIRST_DAY,
    last_day: date = period.LAST_DAY,
) -> DataFrame:
    """Store sketches per board and day, and use them to estimate daily active offer and employer counts."""
    sketch_table = VersionedTable(
        spark, new_temp_path(spark, "summaries"), sketches.DAILY_SKETCH_SCHEMA
    )
    sketch_table.replace(
        sketches.build_daily_sketches(Tables(spark, data_dir).postings())
    )
    return sketches.estimate_active_counts(sketch_table.read(), first_day, last_day)


def retention_what_if(
    spark: SparkSession,
    data_dir: str,
    as_of: date = period.LAST_DAY,
    periods: Sequence[int] = RETENTION_CHOICES,
) -> DataFrame:
    """Simulate how different retention periods affect snapshot size, renewals and reactivations."""
    return history.simulate_retention_periods(
        Tables(spark, data_dir).postings(), as_of, periods
    )


def late_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data lost per board because the same-day merge skips late-arriving batches."""
    return quality.measure_late_batch_loss(
        Tables(spark, data_dir).read("scraped_offers")
    )


def missing_batch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive days on which a board delivered no batch."""
    tables = Tables(spark, data_dir)
    return quality.find_batch_gaps(
        tables.read("scraped_offers"), tables.lookup("boards")
    )


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch failures, lost pages and crawl duration per board and day."""
    return quality.crawl_health(Tables(spark, data_dir).read("listing_pages"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field completeness per board, counting nulls, blanks and placeholders separately."""
    return quality.profile_field_completeness(
        Tables(spark, data_dir).spread("scraped_offers")
    )


def layout_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a field's fill rate dropped sharply for a board, which suggests its markup changed."""
    return quality.detect_layout_drift(Tables(spark, data_dir).read("scraped_offers"))


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per collector run with its duration and its page, warning and error counts."""
    return logs.run_summaries(Tables(spark, data_dir).read("run_logs"))


def merge_log_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged merge's starting row count matches the previously saved row count."""
    return logs.merge_continuity(Tables(spark, data_dir).read("run_logs"))
