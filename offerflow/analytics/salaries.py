"""Reports on advertised salaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from offerflow.functions.skills import skills_prefilter, skill_set
from offerflow.functions.text import strip
from offerflow.operators.offers import deduplicate_offers
from offerflow.operators.ranking import describe_groups
from offerflow.operators.salary import may_contain_salary, with_parsed_salary
from offerflow.schema import OFFER_KEY

_QUARTILES = {"p25_eur": 0.25, "median_eur": 0.5, "p75_eur": 0.75}
_SALARY_PERCENTILES = {"p10_eur": 0.1, "p50_eur": 0.5, "p90_eur": 0.9}


def summarize_salary_by_province(scraped: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count all offers and those with a salary per province, with the salary mean and exact quartiles.

    Unknown provinces are grouped under null.
    """
    offers = with_parsed_salary(
        deduplicate_offers(scraped, "provincia", "salario")
    ).select(strip("provincia").alias("place"), F.col("annual_eur").cast("double"))
    with_province = offers.join(provinces, F.col("place") == F.col("provincia"), "left")
    stats = describe_groups(with_province, "provincia", "annual_eur", _QUARTILES)
    return stats.withColumnsRenamed(
        {"rows": "offers", "values": "priced_offers", "mean": "mean_eur"}
    )


def find_salary_revisions(scraped: DataFrame) -> DataFrame:
    """Find rows where a listing (the offer key excluding salary) was reposted with a different annual salary.

    If a listing has several rows on the same day, the one with the highest salary is used.
    """
    listing_key = fingerprint(*[name for name in OFFER_KEY if name != "salario"])
    with_salary = with_parsed_salary(
        scraped.filter(F.col("fecha").isNotNull() & may_contain_salary())
    ).filter(F.col("low_eur").isNotNull())
    highest_salary_row = F.min(F.struct(-F.col("annual_eur"), "row_id"))
    date_window = Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy("fecha")
    salary = F.col("annual_eur")
    previous_salary = F.col("previous_eur")
    return (
        with_salary.groupBy(*listing_key, "fecha")
        .agg(
            highest_salary_row["row_id"].alias("row_id"),
            F.max(salary).alias("annual_eur"),
        )
        .withColumns(
            {
                "previous_fecha": F.lag("fecha").over(date_window),
                "previous_eur": F.lag(salary).over(date_window),
            }
        )
        .filter(salary != previous_salary)
        .select(
            "row_id",
            "fecha",
            salary.cast("double"),
            "previous_fecha",
            previous_salary.cast("double"),
        )
    )


def summarize_salary_by_skill(
    scraped: DataFrame, min_offers: int = 5, accuracy: int = 1000
) -> DataFrame:
    """Estimate p10, p50 and p90 annual salary per skill. Each is an observed value with rank error <= 1/accuracy."""
    offers = with_parsed_salary(
        deduplicate_offers(
            scraped.filter(may_contain_salary() & skills_prefilter()),
            "salario",
            "requisitos",
        )
    )
    with_salary = offers.filter(F.col("low_eur").isNotNull()).withColumn(
        "amount", F.col("annual_eur").cast("double")
    )
    percentiles = F.percentile_approx(
        "amount", list(_SALARY_PERCENTILES.values()), accuracy
    )
    return (
        with_salary.select(F.explode(skill_set()).alias("skill"), "amount")
        .groupBy("skill")
        .agg(
            F.count("*").alias("priced_offers"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(_SALARY_PERCENTILES)
            ]
        )
        .filter(F.col("priced_offers") >= min_offers)
    )
