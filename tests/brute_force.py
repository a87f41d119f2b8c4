"""Brute-force Python reference implementations of rules SQL cannot express. They share no code with the library."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import combinations

from offerflow.schema import OFFER_KEY
from tests.support import Record


def words(text: str | None) -> list[str]:
    decomposed = unicodedata.normalize("NFD", text or "")
    return re.findall(
        "[a-z0-9]+",
        "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        ).lower(),
    )


def skills(requirements: str | None) -> frozenset[str]:
    tokens = [] if requirements in (None, "Sin Data") else requirements.split(" -")
    return frozenset(token.strip().lower() for token in tokens) - {""}


def is_missing(text: str | None) -> bool:
    return text in (None, "", "Sin Data", "Sin data")


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left or right else 0.0


def offers(scraped_rows: Iterable[Record]) -> list[Record]:
    """Deduplicate rows by offer key, adding each offer's ``offer_id`` and the sorted ``batch_days`` it appeared on."""
    rows_by_key = defaultdict(list)
    for row in scraped_rows:
        rows_by_key[tuple(row[name] for name in OFFER_KEY)].append(row)
    return [
        {
            **rows[0],
            "offer_id": min(row["row_id"] for row in rows),
            "batch_days": sorted({row["batch_date"] for row in rows}),
        }
        for rows in rows_by_key.values()
    ]


def groups(
    nodes: Iterable[Hashable], edges: Iterable[tuple[Hashable, Hashable]]
) -> set[frozenset]:
    """Return the connected components of the graph."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted(
            [component_by_node[left], component_by_node[right]], key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in component_by_node.values()
        }.values()
    }


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> set[frozenset]:
    """Return the connected components, testing every pair of nodes for an edge."""
    nodes = list(nodes)
    return groups(nodes, (pair for pair in combinations(nodes, 2) if has_edge(*pair)))


@dataclass
class Element:
    name: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    content: list["Element | str"] = field(default_factory=list)

    def walk(self) -> Iterator["Element | str"]:
        for child in self.content:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def fits(self, selector: str) -> bool:
        """Return whether this element matches a selector: 'tag', 'tag.class' or 'tag=exact class list'."""
        tag, operator, expected_class = re.fullmatch(
            r"(\w+)([.=]?)(.*)", selector
        ).groups()
        classes = (self.attributes.get("class") or "").split()
        return (
            self.name == tag
            and {
                "": True,
                ".": expected_class in classes,
                "=": classes == expected_class.split(),
            }[operator]
        )


class TreeBuilder(HTMLParser):
    """Build an element tree. Text may arrive in chunks, which are merged until markup starts a new, empty text node."""

    def __init__(self) -> None:
        super().__init__()
        self.open = [Element("")]

    def handle_starttag(self, tag, attrs):
        self.open[-1].content.append(Element(tag, dict(attrs)))
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.open.append(self.open[-1].content[-1])

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.name == tag
        ]
        if depths:
            del self.open[depths[-1] :]
        self.open[-1].content.append("")

    def handle_comment(self, data):
        self.open[-1].content.append("")

    def handle_data(self, data):
        content = self.open[-1].content
        if self.open[-1].name not in ("script", "style"):
            content.append(
                content.pop() + data
                if content and isinstance(content[-1], str)
                else data
            )

    handle_startendtag = handle_starttag
    handle_decl = handle_comment


def tree(html: str | None) -> Element:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def every(element: Element | None, selector: str) -> list[Element]:
    return (
        [
            node
            for node in element.walk()
            if isinstance(node, Element) and node.fits(selector)
        ]
        if element
        else []
    )


def find(element: Element | None, *selectors: str) -> Element | None:
    for selector in selectors:
        element = next(iter(every(element, selector)), None)
    return element


def text(
    element: Element | None, transform: Callable[[str], str] = str.strip
) -> str | None:
    return element and "".join(
        transform(node) for node in element.walk() if isinstance(node, str)
    )


def cards(layout: str, html: str | None) -> Iterator[Record]:
    """Yield the ``card_text`` and raw fields of each card on a page."""
    root = tree(html)
    if layout == "list":
        for card in every(find(root, "div.rand-job-search-results", "ul"), "li"):
            logo = find(card, "div.cards__logo", "img")
            yield {
                "card_text": text(card),
                "title": text(find(card, "h3")),
                "location_text": text(find(card, "p.cards__subtitle")),
                "salary_text": text(
                    find(card, "div.cards__footer", "div.cards__salary-info", "span")
                ),
                "date_text": text(
                    find(card, "div.cards__footer", "div.cards__time-info", "span")
                ),
                "logo_src": logo and logo.attributes.get("src"),
            }
    if layout == "grid":
        container = find(root, "div=col-12 col-sm-12 col-md-12 col-lg-9") or Element("")
        for card in [
            child
            for child in container.content
            if isinstance(child, Element) and child.name == "div"
        ]:
            body = find(card, "div=col-10 col-md-9 col-lg-7")
            tags = find(body, "span=hidden-md-down text-gray-800")
            yield {
                "card_text": text(card),
                "has_body": body is not None,
                "title": text(find(body, "h3", "a")),
                "employer": text(find(body, "a=text-primary link-muted")),
                "meta_text": text(find(body, "span=d-block d-lg-none text-gray-800")),
                "skills": tags and [text(tag) for tag in every(tags, "span")],
            }
    if layout == "tile":
        for card in every(root, "div=listado2014 card oferta"):
            location = find(card, "div.info-oferta", "span.loc", "span.location")
            inner_span = find(location, "span")
            classless_spans = [
                span
                for span in every(find(card, "p.oi"), "span")
                if "class" not in span.attributes
            ]
            yield {
                "card_text": text(card),
                "title": text(find(card, "div.title-block", "a")),
                "employer": text(find(card, "a.empresa", "span"), str),
                "location_text": inner_span
                and text(
                    (
                        inner_span
                        if text(inner_span, str) or find(inner_span, "strong")
                        else location
                    ),
                    str,
                ),
                "date_text": text(find(card, "div.info-oferta", "span.fecha"), str),
                "salary_text": text(find(card, "p.oi", "span.salario"), str),
                "hours_text": text(find(card, "p.oi", "span.oilast"), str),
                "contract_text": text(next(iter(classless_spans), None), str),
            }
