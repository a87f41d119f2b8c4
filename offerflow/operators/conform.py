"""Conform the raw cards of any layout to the twelve-column offer schema."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.functions import fields
from offerflow.functions.columns import with_pushdown_barrier
from offerflow.functions.dates import parse_day_month_year
from offerflow.functions.skills import requirements_text
from offerflow.functions.text import fill_null_with_placeholder
from offerflow.operators.layouts import GRID, LAYOUTS, LIST, TILE
from offerflow.schema import CARD_TYPES, NO_DATA, NO_DATA_LIST_MODE, OFFER_COLUMNS

_NULLABLE_COLUMNS = ("fecha", "oferta_empleo")


def with_stated_date(cards: DataFrame) -> DataFrame:
    """Add the parts of the meta line and ``stated_date``, the date on the card or null if it cannot be parsed."""
    layout = F.col("layout")
    date_text = (
        F.when(layout == LIST, fields.strip_date_prefix(F.col("date_text")))
        .when(layout == GRID, F.col("meta_date"))
        .when(layout == TILE, F.col("date_text"))
    )
    return (
        cards.withColumns(fields.split_meta_line(F.col("meta_text"))._asdict())
        .withColumn("date_text", date_text)
        .withColumn(
            "stated_date", with_pushdown_barrier(parse_day_month_year("date_text"))
        )
    )


def parse_grid_details() -> fields.MetaLine:
    """Parse the meta line of grid cards. Requires the columns added by ``with_stated_date``."""
    parts = fields.MetaParts(*map(F.col, fields.MetaParts._fields))
    return fields.parse_meta_line(
        parts, F.col("stated_date"), F.col("has_body"), F.col("crawl_date")
    )


def _column_mappings_by_layout() -> dict[str, dict[str, Column]]:
    """Map each layout to the expressions for the offer columns it can populate."""
    details = parse_grid_details()
    return {
        LIST: {
            **fields.place_from_hyphen(F.col("location_text"))._asdict(),
            "fecha": F.col("stated_date"),
            "oferta_empleo": F.col("title"),
            "salario": F.col("salary_text"),
            "modalidad": F.lit(NO_DATA_LIST_MODE),
            "empresa": fields.employer_from_logo(F.col("logo_src")),
        },
        GRID: {
            "provincia": details.provincia,
            "fecha": details.posted,
            "oferta_empleo": fill_null_with_placeholder("title"),
            "salario": details.salario,
            "modalidad": details.modalidad,
            "empresa": F.col("employer"),
            "requisitos": requirements_text("skills"),
        },
        TILE: {
            **fields.place_from_comma(F.col("location_text"))._asdict(),
            "fecha": F.col("stated_date"),
            "oferta_empleo": F.col("title"),
            "salario": F.col("salary_text"),
            "tipo_contrato": F.col("contract_text"),
            "tipo_jornada": F.col("hours_text"),
            "empresa": F.col("employer"),
        },
    }


def is_posted_on(day: date | Column) -> Column:
    """Return whether a conformed card has a title and was posted on ``day``. Never null."""
    return F.coalesce(
        (F.col("oferta_empleo") != "") & (F.col("fecha") == day), F.lit(False)
    )


def conform(cards: DataFrame) -> DataFrame:
    """Replace the raw fields with the offer columns and ``fresh``, which flags offers posted on the crawl date.

    All layouts are cleaned in one pass. Cards with an unknown layout are dropped, and other columns pass through.
    """
    mappings = _column_mappings_by_layout()

    def conform_column(name: str) -> Column:
        layout_cases = [
            F.when(F.col("layout") == layout, mapping[name])
            for layout, mapping in mappings.items()
            if name in mapping
        ]
        fallback = [] if name in _NULLABLE_COLUMNS else [F.lit(NO_DATA)]
        return F.coalesce(*layout_cases, *fallback).alias(name)

    passthrough_columns = [
        name for name in cards.columns if name not in (*CARD_TYPES, *OFFER_COLUMNS)
    ]
    offer_columns = [
        name if name == "plataforma" else conform_column(name) for name in OFFER_COLUMNS
    ]
    dated_cards = with_stated_date(cards.filter(F.col("layout").isin(*LAYOUTS)))
    return dated_cards.select(*passthrough_columns, *offer_columns).withColumn(
        "fresh", is_posted_on(F.col("crawl_date"))
    )
