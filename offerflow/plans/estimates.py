"""Queries that train and save a model, then reload it for scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerflow.models import occupations, pay, reposts, skills, volume, work_mode
from offerflow.plans import period
from offerflow.sources.tables import Tables
from offerflow.sources.workspace import new_temp_path


def _read_scraped_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("scraped_offers")


def salary_estimate(
    spark: SparkSession, data_dir: str, learn_before: date = period.ESTIMATE_TEST_DAY
) -> DataFrame:
    """Predict the annual salary for recent offers and for earlier offers that do not disclose one."""
    return pay.estimate_pay(
        _read_scraped_offers(spark, data_dir),
        learn_before,
        new_temp_path(spark, "pay-model"),
    )


def work_mode_estimate(
    spark: SparkSession, data_dir: str, learn_before: date = period.ESTIMATE_TEST_DAY
) -> DataFrame:
    """Predict the work mode for recent offers and for earlier offers whose board does not provide one."""
    return work_mode.estimate_work_mode(
        _read_scraped_offers(spark, data_dir),
        learn_before,
        new_temp_path(spark, "mode-model"),
    )


def skill_suggestions(
    spark: SparkSession, data_dir: str, learn_before: date = period.ESTIMATE_TEST_DAY
) -> DataFrame:
    """Suggest five likely skills for recent offers and for earlier offers that list none."""
    return skills.suggest_skills(
        _read_scraped_offers(spark, data_dir),
        learn_before,
        new_temp_path(spark, "skill-model"),
    )


def repost_likelihood(
    spark: SparkSession, data_dir: str, new_since: date = period.REPOST_TEST_DAY
) -> DataFrame:
    """Predict the probability that each new offer is reposted within two weeks."""
    return reposts.predict_repost_probability(
        _read_scraped_offers(spark, data_dir),
        new_since,
        new_temp_path(spark, "repost-model"),
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, start_date: date = period.FORECAST_DAY
) -> DataFrame:
    """Forecast each board's daily batch size for the week beginning on ``start_date``."""
    return volume.forecast_volume(
        _read_scraped_offers(spark, data_dir),
        Tables(spark, data_dir).lookup("boards"),
        start_date,
    )


def occupation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each offer an occupation label for use as a dashboard filter."""
    return occupations.assign_occupations(_read_scraped_offers(spark, data_dir))
