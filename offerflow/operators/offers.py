"""Deduplicate scraped rows into distinct offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.functions.columns import with_pushdown_barrier
from offerflow.functions.identity import fingerprint
from offerflow.functions.skills import skill_set
from offerflow.schema import OFFER_KEY


def deduplicate_offers(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per offer with the requested text columns.

    ``offer_id`` is the minimum ``row_id``, ``first_seen`` the earliest ``batch_date`` and ``newest_fecha`` the
    latest ``fecha``; Spark prunes unused aggregates. Other text columns are shuffled only as a fingerprint.
    """
    offers = df.groupBy(*fingerprint(*OFFER_KEY), *columns).agg(
        F.min("row_id").alias("offer_id"),
        F.min("batch_date").alias("first_seen"),
        F.max("fecha").alias("newest_fecha"),
    )
    return offers.select("offer_id", "first_seen", "newest_fecha", *columns)


def with_skills(offers: DataFrame, min_skills: int = 1) -> DataFrame:
    """Add ``skills`` and keep only offers with at least ``min_skills`` skills."""
    return offers.withColumn("skills", with_pushdown_barrier(skill_set())).filter(
        F.size("skills") >= min_skills
    )


def collect_posting_dates() -> Column:
    """Collect an offer's distinct dates into a sorted ``dates`` array, bounded in size by the date range."""
    return F.sort_array(F.collect_set("fecha")).alias("dates")


def explode_date_pairs(dates_col: str = "dates") -> Column:
    """Explode a date array into (``fecha``, ``next_fecha``) rows. ``next_fecha`` is null for the last date."""
    return F.inline(
        F.arrays_zip(
            F.col(dates_col).alias("fecha"),
            F.slice(dates_col, 2, F.size(dates_col)).alias("next_fecha"),
        )
    )


def get_offer_posting_days(postings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per offer and distinct ``fecha``, with ``next_fecha`` and the offer's ``posting_days`` count."""
    dated_postings = postings.filter(F.col("fecha").isNotNull())
    offers = dated_postings.groupBy(*fingerprint(*OFFER_KEY), *columns).agg(
        collect_posting_dates()
    )
    return offers.withColumn("posting_days", F.size("dates")).select(
        *columns, "posting_days", explode_date_pairs()
    )
