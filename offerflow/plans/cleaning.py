"""Queries that clean stored cards and scraped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.functions import fields, text
from offerflow.functions.skills import requirements_text
from offerflow.operators import crawls, provinces
from offerflow.operators.conform import conform, parse_grid_details, with_stated_date
from offerflow.operators.layouts import GRID, LIST, TILE
from offerflow.schema import OFFER_COLUMNS
from offerflow.sources.tables import Tables


def _read_cards(spark: SparkSession, data_dir: str, *layouts: str) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .read("offer_cards")
        .filter(F.col("layout").isin(*layouts))
    )


def _read_conformed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(Tables(spark, data_dir).read("offer_cards"))


def location_hyphen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the town and province from each list card's hyphen-separated location."""
    location = fields.place_from_hyphen(F.col("location_text"))
    return (
        _read_cards(spark, data_dir, LIST)
        .withColumns(location._asdict())
        .select("card_id", *location._fields)
    )


def location_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the town and province from each tile card's comma-separated location."""
    location = fields.place_from_comma(F.col("location_text"))
    return (
        _read_cards(spark, data_dir, TILE)
        .withColumns(location._asdict())
        .select("card_id", *location._fields)
    )


def meta_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the province, work mode, posting date and salary of each grid card."""
    details = parse_grid_details()
    cards = with_stated_date(_read_cards(spark, data_dir, GRID))
    return cards.withColumns(details._asdict()).select("card_id", *details._fields)


def posting_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posting date of each list and tile card. Unparseable dates are null."""
    return with_stated_date(_read_cards(spark, data_dir, LIST, TILE)).select(
        "card_id", F.col("stated_date").alias("posted")
    )


def company_from_logo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each list card's employer from its logo filename."""
    employer = fields.employer_from_logo(F.col("logo_src"))
    return _read_cards(spark, data_dir, LIST).select(
        "card_id", employer.alias("empresa")
    )


def requirements_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each grid card's skill tags into a single requirements string."""
    return _read_cards(spark, data_dir, GRID).select(
        "card_id", requirements_text("skills").alias("requisitos")
    )


def conform_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform stored cards to the twelve-column offer schema, flagging those posted on their crawl date as ``fresh``."""
    return _read_conformed_cards(spark, data_dir).select(
        "card_id", "fresh", *OFFER_COLUMNS
    )


def filter_posted_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cards that have a title and were posted on their crawl date, in the offer schema."""
    return (
        _read_conformed_cards(spark, data_dir)
        .filter("fresh")
        .select("card_id", *OFFER_COLUMNS)
    )


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cards on pages up to and including each crawl's cutoff page."""
    cards_within_cutoff = crawls.page_cutoff(_read_conformed_cards(spark, data_dir))
    return cards_within_cutoff.select(
        "card_id", *crawls.CARD_POSITION, "fresh", "stop_page"
    )


def crawl_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each crawl stopped and how many fresh cards were missed as a result."""
    return crawls.truncation(_read_conformed_cards(spark, data_dir))


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from the title, province, town and employer of each scraped row."""
    unaccented_columns = [
        text.fold_accents(name).alias(name)
        for name in ("oferta_empleo", "provincia", "localidad", "empresa")
    ]
    return (
        Tables(spark, data_dir)
        .read("scraped_offers")
        .select("row_id", *unaccented_columns)
    )


def province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the slug and search URL for each scraped row's province."""
    tables = Tables(spark, data_dir)
    scraped_offers = tables.read("scraped_offers").select("row_id", "provincia")
    return provinces.with_search_url(scraped_offers, tables.lookup("provinces"))


def province_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct, possibly malformed, province value to its canonical name."""
    tables = Tables(spark, data_dir)
    return provinces.repair_provinces(
        tables.read("scraped_offers"), tables.lookup("provinces")
    )
