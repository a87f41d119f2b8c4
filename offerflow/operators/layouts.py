"""Selectors and parsers for the cards and fields of the three page layouts.

The CSS class names come from the boards' HTML. Fields are extracted raw; all cleaning is done by column expressions.
"""

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

from offerflow.operators.markup import Page, Tag

LIST, GRID, TILE = "list", "grid", "tile"

_A, _H3, _SPAN = Tag("a"), Tag("h3"), Tag("span")

# List layout: cards are items of a result list, with stripped text fields and a logo.
_LIST_CONTAINER = (Tag("div", "rand-job-search-results"), Tag("ul"))
_LIST_LOGO = (Tag("div", "cards__logo"), Tag("img"))
_LIST_TEXT_SELECTORS = {
    "title": (_H3,),
    "location_text": (Tag("p", "cards__subtitle"),),
    "salary_text": (
        Tag("div", "cards__footer"),
        Tag("div", "cards__salary-info"),
        _SPAN,
    ),
    "date_text": (Tag("div", "cards__footer"), Tag("div", "cards__time-info"), _SPAN),
}

# Grid layout: cards are children of the main column, with stripped text fields and skill tags inside a body.
_GRID_CONTAINER = Tag("div", exactly="col-12 col-sm-12 col-md-12 col-lg-9")
_GRID_BODY = Tag("div", exactly="col-10 col-md-9 col-lg-7")
_GRID_SKILLS = Tag("span", exactly="hidden-md-down text-gray-800")
_GRID_TEXT_SELECTORS = {
    "title": (_H3, _A),
    "employer": (Tag("a", exactly="text-primary link-muted"),),
    "meta_text": (Tag("span", exactly="d-block d-lg-none text-gray-800"),),
}

# Tile layout: cards can appear anywhere on the page. Only the title is stripped.
_TILE_CARD = Tag("div", exactly="listado2014 card oferta")
_TILE_TITLE = (Tag("div", "title-block"), _A)
_TILE_LOCATION = (
    Tag("div", "info-oferta"),
    Tag("span", "loc"),
    Tag("span", "location"),
)
_TILE_TEXT_SELECTORS = {
    "employer": (Tag("a", "empresa"), _SPAN),
    "date_text": (Tag("div", "info-oferta"), Tag("span", "fecha")),
    "salary_text": (Tag("p", "oi"), Tag("span", "salario")),
    "hours_text": (Tag("p", "oi"), Tag("span", "oilast")),
    "contract_text": (Tag("p", "oi"), Tag("span", bare=True)),
}


def _extract_list_fields(page: Page, card: int) -> dict[str, Any]:
    text_fields = {
        name: page.stripped_text(page.first(card, *path))
        for name, path in _LIST_TEXT_SELECTORS.items()
    }
    return {
        **text_fields,
        "logo_src": page.attribute(page.first(card, *_LIST_LOGO), "src"),
    }


def _parse_grid_fields(page: Page, card: int) -> dict[str, Any]:
    body = page.first(card, _GRID_BODY)
    text_fields = {
        name: page.stripped_text(page.first(body, *path))
        for name, path in _GRID_TEXT_SELECTORS.items()
    }
    skill_tags = page.first(body, _GRID_SKILLS)
    skills = (
        None
        if skill_tags is None
        else [page.stripped_text(tag) for tag in page.descendants(skill_tags, _SPAN)]
    )
    return {**text_fields, "has_body": body is not None, "skills": skills}


def _parse_tile_fields(page: Page, card: int) -> dict[str, Any]:
    text_fields = {
        name: page.raw_text(page.first(card, *path))
        for name, path in _TILE_TEXT_SELECTORS.items()
    }
    location = page.first(card, *_TILE_LOCATION)
    label = page.first(location, _SPAN)
    # Some tiles leave the inner span empty and put the location text next to it.
    is_label_empty = (
        page.raw_text(label) == "" and page.first(label, Tag("strong")) is None
    )
    return {
        **text_fields,
        "title": page.stripped_text(page.first(card, *_TILE_TITLE)),
        "location_text": page.raw_text(location if is_label_empty else label),
    }


class Layout(NamedTuple):
    """Functions that locate a page's cards and extract the fields of each card."""

    cards: Callable[[Page], Iterator[int]]
    fields: Callable[[Page, int], dict[str, Any]]


LAYOUTS = {
    LIST: Layout(
        lambda page: page.descendants(
            page.first(page.ROOT, *_LIST_CONTAINER), Tag("li")
        ),
        _extract_list_fields,
    ),
    GRID: Layout(
        lambda page: page.children(page.first(page.ROOT, _GRID_CONTAINER), Tag("div")),
        _parse_grid_fields,
    ),
    TILE: Layout(
        lambda page: page.descendants(page.ROOT, _TILE_CARD), _parse_tile_fields
    ),
}
