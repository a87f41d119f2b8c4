"""A minimal, lenient HTML parser for finding elements in a possibly malformed listing page.

Void elements are empty. Other elements stay open until their own end tag, an ancestor's or the end of the page.
Unmatched end tags are ignored, as is the content of comments, scripts and styles.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

# The characters with the Unicode White_Space property.
_WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# The HTML elements that never have content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+"""
# For ordinary tags only, captures the name (including an end tag's slash) and the attributes.
_MARKUP = re.compile(
    rf"""<(?: (?!(?:script|style)[\s/>]) (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) >?
            | script {_ATTRIBUTES} (?:[^<]++|<(?!/script\s*>))*+
            | style {_ATTRIBUTES} (?:[^<]++|<(?!/style\s*>))*+
            | !--.*?(?:-->|\Z)
            | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Used to truncate numeric character references: eight digits already exceed the Unicode range,
# and Python raises an error when converting thousands of digits to an int.
_OVERLONG_NUMBER = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _get_attribute(attributes: str, name: str) -> str | None:
    """Return the decoded value of an attribute, using the last occurrence if it is repeated."""
    for attribute_name, *value_groups in reversed(_ATTRIBUTE.findall(attributes)):
        if attribute_name.lower() == name:
            return unescape("".join(value_groups))
    return None


class Tag(NamedTuple):
    """A selector for a tag name and, optionally, one class, an exact class list or (``bare``) no class attribute."""

    name: str
    having: str | None = None
    exactly: str | None = None
    bare: bool = False

    def accepts(self, attributes: str) -> bool:
        """Return whether a start tag's classes match this selector. The tag name is not checked."""
        classes = _get_attribute(attributes, "class")
        if self.having:
            return self.having in (classes or "").split()
        if self.exactly:
            return self.exactly.split() == (classes or "").split()
        return classes is None or not self.bare


class Page:
    """A parsed page whose elements are identified by the position of their start tag.

    ``None`` represents a missing element and every method propagates it, so lookups can be chained.
    """

    ROOT = 0

    def __init__(self, html: str) -> None:
        tokens = [None, None, *_MARKUP.split(_OVERLONG_NUMBER.sub(r"&#\1", html))]
        self._names = [name and name.lower() for name in tokens[0::3]]
        self._attributes = tokens[1::3]
        self._text_after = tokens[2::3]
        self._ends = self._find_ends()
        # Cache selector matches because the cards of a page repeat the same few start tags.
        self._accepts = cache(Tag.accepts)

    def _find_ends(self) -> list[int]:
        """Return the exclusive end position of the element or token that starts at each position."""
        ends = list(range(1, len(self._names) + 1))
        open_elements = [self.ROOT]
        end_tags = [""]
        open_counts = defaultdict(int)
        for position, name in enumerate(self._names):
            if name == end_tags[-1]:
                open_counts[end_tags.pop()] -= 1
                ends[open_elements.pop()] = position
            elif name and name[0] != "/":
                if name not in _VOID_ELEMENTS:
                    open_elements.append(position)
                    end_tags.append("/" + name)
                    open_counts[end_tags[-1]] += 1
            elif initial_count := open_counts[name]:
                while open_counts[name] == initial_count:
                    open_counts[end_tags.pop()] -= 1
                    ends[open_elements.pop()] = position
        for element in open_elements:
            ends[element] = len(ends)
        return ends

    def descendants(self, element: int | None, tag: Tag) -> Iterator[int]:
        """Yield all matching descendants of ``element``, in document order."""
        if element is not None:
            position = element
            while position := self._next(tag, position + 1, self._ends[element]):
                yield position

    def children(self, element: int | None, tag: Tag) -> Iterator[int]:
        """Yield the matching direct children of ``element``."""
        if element is not None:
            position = element + 1
            while position < self._ends[element]:
                if self._next(tag, position, position + 1):
                    yield position
                position = self._ends[position]

    def first(self, element: int | None, *path: Tag) -> int | None:
        """Step to the first matching descendant for each tag in turn, without backtracking."""
        for tag in path:
            if element is not None:
                element = self._next(tag, element + 1, self._ends[element])
        return element

    def attribute(self, element: int | None, name: str) -> str | None:
        """Return the value of the element's attribute called ``name``."""
        return (
            None if element is None else _get_attribute(self._attributes[element], name)
        )

    def raw_text(self, element: int | None) -> str | None:
        """Concatenate the element's text nodes, preserving whitespace."""
        return None if element is None else "".join(self._text_nodes(element))

    def stripped_text(self, element: int | None) -> str | None:
        """Strip each of the element's text nodes and concatenate them without a separator."""
        return (
            None
            if element is None
            else "".join(
                [node.strip(_WHITESPACE) for node in self._text_nodes(element)]
            )
        )

    def _next(self, tag: Tag, start: int, end: int) -> int | None:
        try:
            position = self._names.index(tag.name, start, end)
            while not self._accepts(tag, self._attributes[position]):
                position = self._names.index(tag.name, position + 1, end)
        except ValueError:
            return None
        return position

    def _text_nodes(self, element: int) -> Iterator[str]:
        return map(
            unescape, filter(None, self._text_after[element : self._ends[element]])
        )
