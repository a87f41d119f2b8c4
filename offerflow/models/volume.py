"""Forecast each board's daily batch size, as a baseline for detecting broken crawls."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.functions.dates import date_range
from offerflow.sources.workspace import materialize

_MIN_WEEKS_FOR_TREND = 3


def _compute_daily_volumes(
    scraped: DataFrame, boards: DataFrame, start_date: date
) -> DataFrame:
    """Count rows per board and day before ``start_date``. ``week`` is an offset, with week 0 starting on that date."""
    history = scraped.filter(F.col("batch_date") < start_date)
    week = F.floor(F.datediff("batch_date", F.lit(start_date)) / 7)
    daily_volumes = history.groupBy(
        "plataforma", week.alias("week"), F.weekday("batch_date").alias("weekday")
    ).count()
    return daily_volumes.join(boards, "plataforma", "left_semi")


def _select_complete_weeks(daily_volumes: DataFrame) -> DataFrame:
    """Return the ``total`` per ``week``, excluding weeks in which days are missing for all boards."""
    weeks = daily_volumes.groupBy("week").agg(
        F.sum("count").alias("total"), F.count_distinct("weekday").alias("days")
    )
    return weeks.filter(F.col("days") == weeks.agg(F.max("days")).scalar())


def forecast_volume(
    scraped: DataFrame, boards: DataFrame, start_date: date
) -> DataFrame:
    """Forecast ``expected_rows`` per board and day for the week from ``start_date``, using earlier batches only.

    The weekly total is extrapolated by linear regression on past weekly totals. Each board and weekday is
    allocated its median share of those totals, which is robust to an occasional outage. After the first
    aggregation, the data is bounded by boards times days.
    """
    daily_volumes = materialize(
        _compute_daily_volumes(scraped, boards, start_date), "volumes"
    )
    weeks = _select_complete_weeks(daily_volumes)
    trend = F.when(
        F.count("*") >= _MIN_WEEKS_FOR_TREND, F.regr_intercept("total", "week")
    )
    forecast_total = weeks.agg(F.coalesce(trend, F.avg("total"))).scalar()
    return (
        boards.withColumn(
            "batch_date",
            F.explode(date_range(start_date, start_date + timedelta(days=6))),
        )
        .withColumn(
            "weeks", weeks.agg(F.collect_list(F.struct("week", "total"))).scalar()
        )
        .select(
            "plataforma",
            "batch_date",
            F.weekday("batch_date").alias("weekday"),
            F.inline_outer("weeks"),
        )
        .join(daily_volumes, ["plataforma", "week", "weekday"], "left")
        .groupBy("plataforma", "batch_date")
        .agg(F.median(F.coalesce("count", F.lit(0)) / F.col("total")).alias("share"))
        .select(
            "plataforma",
            "batch_date",
            F.greatest(F.col("share") * forecast_total, F.lit(0.0)).alias(
                "expected_rows"
            ),
        )
    )
