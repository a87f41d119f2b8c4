"""Parse and clean the raw text fields of an offer card.

Cleaned values are part of an offer's natural key. Parsing quirks, such as the province of a hyphenated town
or a trailing space before a parenthesis, are therefore preserved: new rows must still match stored ones.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerflow.functions.text import (
    fill_null_with_placeholder,
    part,
    remove_substrings,
    strip,
)

# Literals used by the boards: whole-province and remote markers, the date prefix, badges and logo file affixes.
_WHOLE_PROVINCE = "Todo"
REMOTE = "100% remoto"
_DATE_PREFIX = "desde "
_BADGES = ("Nueva", "Actualizada")
_LOGO_AFFIXES = ("logo_", ".svg")

_DATE_LENGTH = len("dd/MM/yyyy")


class Location(NamedTuple):
    """A town and its province."""

    localidad: Column
    provincia: Column


class MetaParts(NamedTuple):
    """The raw segments of a grid card's metadata line."""

    meta_head: Column
    meta_date: Column
    meta_salary: Column
    meta_is_remote: Column


class MetaLine(NamedTuple):
    """The parsed fields of a grid card's metadata line."""

    provincia: Column
    modalidad: Column
    posted: Column
    salario: Column


def place_from_hyphen(text: Column) -> Location:
    """Parse 'town - province', ignoring text after a second hyphen. With no hyphen, both get the placeholder."""
    return Location(
        *[
            fill_null_with_placeholder(
                F.when(text.contains("-"), strip(part(text, "-", position)))
            )
            for position in (1, 2)
        ]
    )


def place_from_comma(text: Column) -> Location:
    """Parse 'Todo <province>', 'town, province' or a single name, which is used for both fields."""
    is_whole_province = text.contains(_WHOLE_PROVINCE)
    last_word = strip(F.substring_index(text, " ", -1))

    def extract_field(whole_province_value: Column, position: int) -> Column:
        token = strip(part(text, ",", position))
        return fill_null_with_placeholder(
            F.when(is_whole_province, whole_province_value)
            .when(text.contains(","), token)
            .otherwise(text)
        )

    return Location(
        extract_field(F.concat(F.lit(f"{_WHOLE_PROVINCE} "), last_word), 1),
        extract_field(last_word, 2),
    )


def strip_date_prefix(text: Column) -> Column:
    """Remove the optional prefix from a list card's date, as in 'desde 5/2/2024'."""
    return remove_substrings(text, _DATE_PREFIX)


def employer_from_logo(url: Column) -> Column:
    """Make a name of a logo's file name: '/img/logo_HORNO_Sur.svg' gives 'Horno sur'."""
    name = F.replace(
        remove_substrings(F.substring_index(url, "/", -1), *_LOGO_AFFIXES),
        F.lit("_"),
        F.lit(" "),
    )
    return fill_null_with_placeholder(
        F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substr(name, F.lit(2))))
    )


def split_meta_line(text: Column) -> MetaParts:
    """Split '<head> - dd/MM/yyyy<badge><salary>' at its first hyphen.

    Without a hyphen, the date is read from the start and the head is all but the last character.
    """
    head = F.when(text.contains("-"), F.substring_index(text, "-", 1)).otherwise(
        F.left(text, F.length(text) - 1)
    )
    tail = F.substr(text, F.instr(text, "-") + 1)
    return MetaParts(
        meta_head=head,
        meta_date=F.substring(strip(tail), 1, _DATE_LENGTH),
        # The salary follows one space and the date.
        meta_salary=strip(
            remove_substrings(F.substr(tail, F.lit(_DATE_LENGTH + 2)), *_BADGES)
        ),
        meta_is_remote=text.contains(REMOTE),
    )


def parse_meta_line(
    parts: MetaParts, parsed_date: Column, has_body: Column, crawl_date: Column
) -> MetaLine:
    """Parse the segments of a metadata line, given the ``parsed_date`` already extracted from them.

    The head is 'province (work mode)' or just a province. Without a valid date, the text fields get the placeholder
    and the posting date falls back to the crawl date. A card without a body is an advert and gets a null date.
    """
    head, _, salary, is_remote = parts
    open_pos = F.instr(head, "(")
    close_pos = F.instr(head, ")")
    has_mode = (open_pos > 0) & (close_pos > 0)
    province = F.when(
        ~is_remote,
        F.when(has_mode, F.substring_index(head, "(", 1)).otherwise(strip(head)),
    )
    mode = F.when(is_remote, REMOTE).when(
        has_mode, F.substr(head, open_pos + 1, close_pos - open_pos - 1)
    )

    def value_or_placeholder(value: Column) -> Column:
        return fill_null_with_placeholder(
            F.when(has_body & parsed_date.isNotNull(), value)
        )

    return MetaLine(
        provincia=value_or_placeholder(province),
        modalidad=value_or_placeholder(mode),
        posted=F.when(has_body, F.coalesce(parsed_date, crawl_date)),
        salario=value_or_placeholder(F.when(F.length(salary) > 1, salary)),
    )
