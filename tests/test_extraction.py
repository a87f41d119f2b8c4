"""Test extraction from pages to batches and the snapshot against a reference using the stdlib HTML parser and SQL."""

from functools import cache
from time import process_time

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from offerflow.operators.markup import Page, Tag
from offerflow.operators.pages import parse_fields
from offerflow.plans import cleaning_sql, extraction_sql, snapshot
from offerflow.plans.snapshot_sql import merged
from offerflow.schema import BOARDS, LISTING_PAGES, OFFER_CARDS
from tests import awkward, brute_force
from tests.support import assert_matches_sql, day, connect_duckdb, records, table

_RAW_CARDS_SQL = "(SELECT * EXCLUDE (plataforma) FROM offer_cards)"
_CANDIDATE_CARDS_SQL = (
    f"FROM ({cleaning_sql.CONFORM_OFFERS}) JOIN {_RAW_CARDS_SQL} USING (card_id)"
)
_ELIGIBLE_CARDS_SQL = f"{_CANDIDATE_CARDS_SQL} WHERE fresh AND card_id IN (SELECT card_id FROM ({cleaning_sql.PAGE_CUTOFF}))"


@cache
def with_extracted_cards(
    folder: str, responses: str = "listing_pages"
) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with ``offer_cards`` replaced by the cards parsed from ``responses``."""
    connection = connect_duckdb(folder)
    page_scan_sql = extraction_sql.PAGE_SCAN.replace("listing_pages", responses)
    pages = connection.sql(
        f"FROM ({page_scan_sql}) NATURAL JOIN (SELECT response_id, html FROM listing_pages)"
    )
    cards = [
        {**page, **card, "card_no": card_no}
        for page in pa.table(pages).to_pylist()
        for card_no, card in enumerate(
            brute_force.cards(page["layout"], page["html"]), 1
        )
    ]
    schema = pa.schema(
        [
            *to_arrow_schema(OFFER_CARDS),
            ("response_id", pa.int64()),
            ("card_text", pa.string()),
        ]
    )
    cards_table = pa.Table.from_pylist(
        [{**card, "card_id": card_id} for card_id, card in enumerate(cards)], schema
    )
    connection.from_arrow(cards_table).create_view("offer_cards")
    return connection


def test_daily_run_processes_only_responses_from_run_date(spark, folder):
    connection = with_extracted_cards(
        folder, "(FROM listing_pages WHERE crawl_date = DATE '2024-02-05')"
    )
    assert_matches_sql(
        snapshot.daily_run(spark, folder),
        connection,
        merged(_ELIGIBLE_CARDS_SQL, "DATE '2024-02-05'"),
    )


# Synthetic fragments for generating malformed HTML.
_HTML_FRAGMENTS = [
    *[
        "<div>",
        "</div>",
        "<DIV class='a b'>",
        "<span class=a>",
        "</span >",
        "<p>",
        "</p>",
        "<span/>",
        "</font>",
    ],
    *[
        "<br>",
        "</br>",
        '<img alt="a > b" src=x>',
        "<!-- <div> -->",
        "<script>'</div>'</script>",
        "<style>p{}</style>",
    ],
    *["text", " ", "\n", "&nbsp;", "&amp;lt;", "&#xED;", "1 < 2", "<!DOCTYPE html>"],
]


@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_parsing_matches_stdlib_parser(html):
    page, root = Page(html), brute_force.tree(html)
    for tag, selector in [
        (Tag("div"), "div"),
        (Tag("span", "a"), "span.a"),
        (Tag("div", exactly="a b"), "div=a b"),
    ]:
        actual = [
            (page.raw_text(element), page.stripped_text(element))
            for element in page.descendants(page.ROOT, tag)
        ]
        nodes = brute_force.every(root, selector)
        assert actual == [
            (brute_force.text(node, str), brute_force.text(node)) for node in nodes
        ]


@pytest.mark.parametrize(
    "ending",
    ["", "<b", '<a href="x', "</p", "<!-- never closed", "<script>never closed"],
)
def test_truncated_page_preserves_preceding_content(ending):
    page = Page(f"<div><p>kept{ending}")
    assert page.stripped_text(page.first(page.ROOT, Tag("div"), Tag("p"))) == "kept"


def test_corrupt_page_does_not_fail_job(spark):
    # Synthetic input with oversized numeric character references and an invalid UTF-8 byte.
    html = awkward.page_html(
        "list", [{"title": f"&#{'9' * 5000};&#{'0' * 5000}65;ñ"}]
    ).encode("latin-1")
    page_df = spark.range(1).select(
        F.lit("list").alias("layout"), F.lit(html).cast("string").alias("html")
    )
    assert (
        parse_fields(page_df).first().cards[0].title
        == "\N{REPLACEMENT CHARACTER}A\N{REPLACEMENT CHARACTER}"
    )


def test_selector_path_does_not_backtrack():
    page = Page("<p>no link</p><p><a>link</a></p>")
    assert page.first(page.ROOT, Tag("p"), Tag("a")) is None


def test_deep_nesting_does_not_hit_recursion_limit():
    page = Page("<div>" * 50_000 + "deep")
    assert page.stripped_text(page.first(page.ROOT, Tag("div"))) == "deep"


def test_unmatched_end_tags_after_unclosed_elements_parse_in_linear_time():
    def measure_parse_time(tag_count):
        start_time = process_time()
        Page("<b>" * tag_count + "</i>" * tag_count)
        return process_time() - start_time

    assert min(measure_parse_time(40_000) for _ in range(3)) < 30 * min(
        measure_parse_time(5_000) for _ in range(3)
    )
