"""Incremental merge: append a delta, deduplicate to each offer's latest record and drop expired offers."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.functions.dates import parse_iso_date, retention_cutoff
from offerflow.schema import OFFER_KEY, OFFERS, RETENTION_DAYS, require_columns


def cast_fecha(df: DataFrame) -> DataFrame:
    """Cast ``fecha`` from a yyyy-MM-dd string to a date. Empty strings become null; malformed values fail the job."""
    text = F.col("fecha")
    parse_error = F.raise_error(F.concat(F.lit("malformed fecha: "), text))
    return df.withColumn(
        "fecha", F.when(text != "", F.coalesce(parse_iso_date(text), parse_error))
    )


def union_offers(*tables: DataFrame) -> DataFrame:
    """Union offer tables, keeping duplicates. Each must have the twelve typed columns of the offer schema."""
    return reduce(
        DataFrame.unionByName, [require_columns(table, OFFERS) for table in tables]
    )


def retain_recent(
    offers: DataFrame, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Keep rows posted at most ``retention_days`` before ``as_of``. Future dates are kept; null dates are dropped."""
    return offers.filter(F.col("fecha") >= retention_cutoff(as_of, retention_days))


def keep_latest(df: DataFrame, date_column: str = "fecha") -> DataFrame:
    """Deduplicate on all columns except ``date_column``, keeping the latest date. Rows with a null date are dropped."""
    key_columns = [name for name in df.columns if name != date_column]
    dated_df = df.filter(F.col(date_column).isNotNull())
    return (
        dated_df.groupBy(key_columns)
        .agg(F.max(date_column).alias(date_column))
        .select(df.columns)
    )


def merge_offers(
    base: DataFrame,
    delta: DataFrame,
    as_of: date,
    retention_days: int = RETENTION_DAYS,
    buckets: int | None = None,
) -> DataFrame:
    """Return the offers in ``base`` and ``delta`` that are active on ``as_of``, each with its latest date.

    Applying retention before deduplication gives the same result and lets the date filter be pushed down to the scans.
    Partial aggregation removes duplicates before the shuffle, so a heavily duplicated offer cannot cause skew.
    If ``base`` is stored in ``buckets`` by offer key, the delta is repartitioned to match and the base is not shuffled.
    """
    base, delta = [
        retain_recent(union_offers(table), as_of, retention_days)
        for table in (base, delta)
    ]
    if buckets:
        delta = keep_latest(delta).repartition(buckets, *OFFER_KEY)
    return keep_latest(base.unionByName(delta))


def refresh(
    base: DataFrame, delta: DataFrame, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Like ``merge_offers``, but skip retention when the delta is empty, so an outage cannot empty the snapshot."""
    merged = merge_offers(base, delta, as_of, retention_days)
    return union_offers(base) if delta.isEmpty() else merged
