"""Job market queries covering employers, salaries, skills and related offers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.analytics import (
    catalogue,
    history,
    market,
    matching,
    salaries,
    similar,
    sketches,
    skills,
)
from offerflow.operators.salary import with_parsed_salary
from offerflow.plans import period
from offerflow.sources.tables import Tables
from offerflow.sources.workspace import new_temp_path

SAVED_SEARCHES = ("ingeniero datos", "TÉCNICO inglés", "cocina")


def _read_scraped_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("scraped_offers")


def _read_repartitioned_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).spread("scraped_offers")


def dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers and employers for every combination of the dashboard's four filters."""
    return market.compute_dashboard_counts(
        Tables(spark, data_dir).read("base_snapshot")
    )


def offer_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Return the offers that match each keyword search, ignoring case and accents."""
    return market.search_offers(_read_repartitioned_offers(spark, data_dir), searches)


def top_employers_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten employers by offer count in each province, with their market share."""
    return market.get_top_employers(
        _read_scraped_offers(spark, data_dir),
        Tables(spark, data_dir).lookup("provinces"),
    )


def employer_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which employers repost offers and how often."""
    return history.summarize_employer_reposts(_read_scraped_offers(spark, data_dir))


def cross_board_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs advertised on multiple boards and the board that listed each one first."""
    return market.find_cross_board_offers(_read_repartitioned_offers(spark, data_dir))


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent job titles, with a bounded error on the counts."""
    return sketches.estimate_top_titles(_read_repartitioned_offers(spark, data_dir))


def salary_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scraped row's salary into a range, a pay period and an annualized amount."""
    low, high, annual = [
        F.col(name).cast("double") for name in ("low_eur", "high_eur", "annual_eur")
    ]
    return with_parsed_salary(_read_scraped_offers(spark, data_dir)).select(
        "row_id", low, high, "pay_period", annual
    )


def salary_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize advertised annual salaries and the salary disclosure rate by province."""
    return salaries.summarize_salary_by_province(
        _read_scraped_offers(spark, data_dir),
        Tables(spark, data_dir).lookup("provinces"),
    )


def salary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers reposted with a different salary, which the merge treats as new offers."""
    return salaries.find_salary_revisions(_read_repartitioned_offers(spark, data_dir))


def approx_salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper annual salary quantiles for each skill."""
    return salaries.summarize_salary_by_skill(_read_scraped_offers(spark, data_dir))


def skill_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's weekly offer count and share, alongside the previous week's demand."""
    return skills.compute_weekly_demand(_read_scraped_offers(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring skill pairs and their lift."""
    return skills.skill_pairs(_read_scraped_offers(spark, data_dir))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four required skills."""
    return skills.find_frequent_skill_sets(_read_scraped_offers(spark, data_dir))


def skill_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's PageRank in the skill co-occurrence graph."""
    return skills.compute_skill_page_rank(_read_scraped_offers(spark, data_dir))


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employer name variants across boards, legal suffixes and typos."""
    return matching.cluster_employer_names(_read_scraped_offers(spark, data_dir))


def vacancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each employer's offers into vacancies, linking rewordings, salary revisions and cross-posts."""
    return matching.cluster_vacancies(_read_scraped_offers(spark, data_dir))


def vacancy_catalogue(
    spark: SparkSession, data_dir: str, as_of: date = period.LAST_DAY
) -> DataFrame:
    """Write and read back one canonical record per active vacancy, merged across boards and reposts."""
    provinces = Tables(spark, data_dir).lookup("provinces")
    return catalogue.write_catalogue(
        _read_scraped_offers(spark, data_dir),
        provinces,
        as_of,
        new_temp_path(spark, "catalogue"),
    )


def similar_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer, find up to five offers from other employers that require similar skills."""
    return similar.similar_offers(_read_scraped_offers(spark, data_dir))
