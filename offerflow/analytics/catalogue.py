"""Curated dashboard table with one record per active vacancy, consolidated across job boards and reposts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.analytics.matching import cluster_employer_names, cluster_vacancies
from offerflow.functions.dates import retention_cutoff
from offerflow.functions.identity import fingerprint
from offerflow.functions.skills import skill_set
from offerflow.functions.text import is_missing
from offerflow.operators.provinces import repair_provinces
from offerflow.operators.salary import with_parsed_salary
from offerflow.schema import OFFER_KEY
from offerflow.sources.staging import Staging
from offerflow.sources.workspace import materialize

TABLE_NAME = "vacancies.parquet"

_TEXT_COLUMNS = (
    "oferta_empleo",
    "empresa",
    "provincia",
    "modalidad",
    "tipo_contrato",
    "tipo_jornada",
)


def _get_active_offers(scraped: DataFrame, as_of: date) -> DataFrame:
    """Return the offers active on ``as_of``, with the date and id of each offer's latest row in ``newest``."""
    # The offer id can come from any row, but text columns are shuffled only for active rows.
    text_columns = (*_TEXT_COLUMNS, "salario", "requisitos")
    row = F.struct(F.struct("fecha", "row_id").alias("newest"), *text_columns)
    offers = scraped.groupBy(*fingerprint(*OFFER_KEY)).agg(
        F.min("row_id").alias("offer_id"),
        F.max(F.when(F.col("fecha") >= retention_cutoff(as_of), row)).alias("live"),
    )
    return offers.filter(F.isnotnull("live")).select("offer_id", "live.*")


def _latest_value(name: str, is_present: Column) -> Column:
    return F.max_by(name, F.when(is_present, F.col("newest"))).alias(name)


def build_vacancy_catalogue(
    scraped: DataFrame, provinces: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per cluster from ``cluster_vacancies`` that has an active offer on ``as_of``.

    Each column takes the latest non-missing value among the active offers, using the canonical employer name, the
    repaired province and the salary as ``annual_eur``. ``skills`` is the union of those offers' skills.
    """
    employer_lookup = materialize(
        cluster_employer_names(scraped).select("empresa", "group_name"), "employers"
    )
    province_lookup = materialize(
        repair_provinces(scraped, provinces).select("provincia", "known_provincia"),
        "provinces",
    )
    cleaned = (
        with_parsed_salary(
            _get_active_offers(scraped, as_of).join(
                cluster_vacancies(scraped), "offer_id"
            )
        )
        .join(employer_lookup, "empresa", "left")
        .join(province_lookup, "provincia", "left")
        .withColumns(
            {"empresa": F.col("group_name"), "provincia": F.col("known_provincia")}
        )
        .select(
            "cluster_id",
            "newest",
            *_TEXT_COLUMNS,
            F.col("annual_eur").cast("double"),
            skill_set().alias("skills"),
        )
    )
    return (
        cleaned.withColumn("skill", F.explode_outer("skills"))
        .groupBy("cluster_id")
        .agg(
            *[_latest_value(name, ~is_missing(name)) for name in _TEXT_COLUMNS],
            _latest_value("annual_eur", F.isnotnull("annual_eur")),
            F.sort_array(F.collect_set("skill")).alias("skills"),
            F.max("newest.fecha").alias("last_posted"),
        )
    )


def write_catalogue(
    scraped: DataFrame, provinces: DataFrame, as_of: date, folder: str
) -> DataFrame:
    """Write the catalogue for ``as_of`` to the Parquet table ``TABLE_NAME`` in ``folder`` and read it back."""
    spark = scraped.sparkSession
    catalogue = build_vacancy_catalogue(scraped, provinces, as_of)
    staging = Staging(spark, folder, str(as_of))
    catalogue.write.parquet(f"{staging.folder}/{TABLE_NAME}")
    staging.swap(TABLE_NAME)
    return spark.read.schema(catalogue.schema).parquet(f"{folder}/{TABLE_NAME}")
