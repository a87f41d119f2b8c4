"""Extract offer cards from archived HTTP responses.

Response bodies make up most of the data, so they are never shuffled. Each is parsed in the task that scans
it, and page loads are deduplicated afterwards, when only the parsed cards need to be shuffled.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from offerflow.operators.layouts import GRID, LAYOUTS, LIST, TILE, Layout
from offerflow.operators.long_texts import TextBatches, map_texts
from offerflow.operators.markup import Page
from offerflow.operators.ranking import top_n_per_group
from offerflow.schema import CARD_TYPES, STRING, struct_of

HTTP_OK = 200
CARD = struct_of(**CARD_TYPES)

# Tile boards paginate by result offset rather than page number.
_TILES_PER_PAGE = 40


def is_failure() -> Column:
    """Return whether a request failed: its status is not 200, or is null after a timeout."""
    return ~F.col("http_status").eqNullSafe(HTTP_OK)


def extract_page_number(url: Column, layout: Column) -> Column:
    """Extract the page number from '.../pg-N/', '?pagina=N' or '?DESDE=<first result>', defaulting to 1."""
    url_without_fragment = F.substring_index(url, "#", 1)

    def extract_int(prefix: str, suffix: str) -> Column:
        matches = F.regexp_extract_all(
            url_without_fragment, F.lit(prefix + "([0-9]{1,9})" + suffix)
        )
        return F.get(matches, 0).cast("int")

    def extract_query_param(name: str) -> Column:
        return extract_int(rf"(?s)\A[^?]*+\?(?:.*?&)??{name}=", r"(?:&|\z)")

    page_number = (
        F.when(layout == LIST, extract_int("pg-", r"/\z"))
        .when(layout == GRID, extract_query_param("pagina"))
        .when(
            layout == TILE,
            F.ceil(extract_query_param("DESDE") / _TILES_PER_PAGE).cast("int"),
        )
    )
    return F.coalesce(page_number, F.lit(1))


def get_successful_pages(responses: DataFrame, boards: DataFrame) -> DataFrame:
    """Return the successful responses for the given boards, with ``layout`` and ``page_no``."""
    successful_responses = responses.where(F.col("http_status") == HTTP_OK).drop(
        "http_status"
    )
    pages = successful_responses.join(
        boards.select("plataforma", "layout"), "plataforma"
    )
    return pages.withColumn(
        "page_no", extract_page_number(F.col("url"), F.col("layout"))
    ).drop("url")


def deduplicate_page_loads(pages: DataFrame) -> DataFrame:
    """Keep the earliest load of each page within a crawl."""
    return top_n_per_group(
        pages, ["crawl_id", "page_no"], ["fetched_at", "response_id"], 1
    ).drop("place")


def _parse(
    pages: DataFrame,
    card: StructType,
    read_card: Callable[[Layout, Page, int], dict[str, Any]],
) -> DataFrame:
    """Replace ``html`` with a ``cards`` array built by applying ``read_card`` to each card in page order."""
    cards_type = to_arrow_type(ArrayType(card))

    def parse_page(layout: Layout | None, html: str) -> list[dict[str, Any]]:
        if not (layout and html):
            return []
        page = Page(html)
        return [read_card(layout, page, element) for element in layout.cards(page)]

    def parse_batches(batches: TextBatches) -> Iterator[pa.RecordBatch]:
        for batch, bodies in batches:
            layouts = map(LAYOUTS.get, batch["layout"].to_pylist())
            yield batch.append_column(
                "cards", pa.array(list(map(parse_page, layouts, bodies)), cards_type)
            )

    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    utf8_pages = pages.withColumn("html", F.make_valid_utf8("html"))
    return map_texts(
        utf8_pages,
        "html",
        parse_batches,
        StructType([*passthrough_fields, StructField("cards", ArrayType(card))]),
    )


def parse_fields(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with a ``cards`` array holding the raw fields of each card."""
    return _parse(pages, CARD, lambda layout, page, card: layout.fields(page, card))


def parse_texts(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with a ``cards`` array holding the full stripped ``card_text`` of each card."""
    return _parse(
        pages,
        struct_of(card_text=STRING),
        lambda _, page, card: {"card_text": page.stripped_text(card)},
    )


def explode_cards(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per card, with its page's columns, a 1-based ``card_no`` and an ``ends_page`` flag."""
    page_columns = [name for name in parsed_pages.columns if name != "cards"]
    pages_with_count = parsed_pages.withColumn("card_count", F.size("cards"))
    cards = pages_with_count.select(
        *page_columns, "card_count", F.posexplode("cards").alias("index", "card")
    )
    card_no = F.col("index") + 1
    return cards.select(
        *page_columns,
        card_no.alias("card_no"),
        (card_no == F.col("card_count")).alias("ends_page"),
        "card.*",
    )


def extract_cards(responses: DataFrame, boards: DataFrame) -> DataFrame:
    """Extract the raw fields of every card from the first successful load of each page."""
    return explode_cards(
        deduplicate_page_loads(parse_fields(get_successful_pages(responses, boards)))
    )
