"""Sessionize crawl activity and match failed fetches to their successful retries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.dates import time_bucket, elapsed_seconds
from offerflow.operators.pages import is_failure

SESSION_GAP_SECONDS = 300
RECOVERY_SECONDS = 600

_MICROS_PER_SECOND = 1_000_000
_PAGE_KEY = ["crawl_id", "url"]


def to_singleton_sessions(responses: DataFrame) -> DataFrame:
    """Convert each response to a single-response session, as input for ``merge_sessions``."""
    return responses.select(
        "crawl_id",
        F.col("fetched_at").alias("started_at"),
        F.col("fetched_at").alias("ended_at"),
        F.lit(1).cast("long").alias("responses"),
        is_failure().cast("long").alias("failures"),
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge the sessions of each crawl that overlap or are at most ``gap_seconds`` apart.

    Sessions that start in the same time bucket of that length always merge. Pre-aggregating them reduces a crawl
    to one row per bucket, regardless of its response count.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("responses").alias("responses"),
        F.sum("failures").alias("failures"),
    ]
    buckets = sessions.groupBy(
        "crawl_id", time_bucket("started_at", gap_seconds).alias("slot")
    ).agg(*aggregations)
    window = Window.partitionBy("crawl_id").orderBy("slot")
    previous_end = F.max(F.unix_micros("ended_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "resumes",
        F.unix_micros("started_at") - previous_end > gap_seconds * _MICROS_PER_SECOND,
    )
    sessionized = flagged.withColumn("session", F.count_if("resumes").over(window))
    return sessionized.groupBy("crawl_id", "session").agg(*aggregations).drop("session")


def _find_next_successes(responses: DataFrame) -> DataFrame:
    """Return the ``next`` successful response for each crawl, URL and failure timestamp.

    This as-of join avoids generating row pairs or sending a hot URL to a single task. It first finds the earliest
    success after each one-second bucket, so each timestamp only needs to look ahead within its own bucket.
    """
    success = F.when(~is_failure(), F.struct("fetched_at", "response_id"))
    by_timestamp = (
        responses.groupBy(*_PAGE_KEY, "fetched_at")
        .agg(F.min(success).alias("success"), F.bool_or(is_failure()).alias("failed"))
        .withColumn("second", F.unix_seconds("fetched_at"))
    )

    def find_next_success(partition_columns: list[str], time_column: str) -> Column:
        window = Window.partitionBy(partition_columns).orderBy(
            F.desc_nulls_first(time_column)
        )
        return F.min("success").over(window.rowsBetween(Window.unboundedPreceding, -1))

    # One sentinel row per second, with a null timestamp, carries the earliest success after that second.
    sentinel_rows = (
        by_timestamp.groupBy(*_PAGE_KEY, "second")
        .agg(F.min("success").alias("success"))
        .withColumn("success", find_next_success(_PAGE_KEY, "second"))
    )
    return (
        by_timestamp.unionByName(sentinel_rows, allowMissingColumns=True)
        .withColumn("next", find_next_success([*_PAGE_KEY, "second"], "fetched_at"))
        .filter("failed")
        .select(*_PAGE_KEY, "fetched_at", "next")
    )


def find_recoveries(
    responses: DataFrame, within_seconds: int = RECOVERY_SECONDS
) -> DataFrame:
    """Return each failed response with the next success for its crawl and URL, if one occurred ``within_seconds``."""
    is_within_limit = (
        F.unix_micros("next.fetched_at") - F.unix_micros("fetched_at")
        <= within_seconds * _MICROS_PER_SECOND
    )
    failures = responses.filter(is_failure())
    return failures.join(
        _find_next_successes(responses).filter(is_within_limit),
        [*_PAGE_KEY, "fetched_at"],
        "left",
    ).select(
        "response_id",
        "http_status",
        F.col("next.response_id").alias("recovery_id"),
        elapsed_seconds("fetched_at", "next.fetched_at").alias("wait_seconds"),
    )
