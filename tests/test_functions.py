"""Unit tests for column functions, using hand-written cases."""

import sys
import unicodedata
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from offerflow.functions import dates, fields, text
from offerflow.functions.identity import fingerprint
from offerflow.functions.skills import requirements_text, skill_set
from offerflow.operators.salary import with_parsed_salary
from offerflow.schema import CARD_TYPES, STRING, TIMESTAMP, struct_of
from tests import brute_force
from tests.awkward import COMBINING_ACUTE, NBSP
from tests.support import records, table

NO_DATA = "Sin Data"
VALUE = "value"


@pytest.fixture
def check(spark):
    """Assert that a single-column function maps each key of ``cases`` to its value."""

    def assert_cases(function, cases, data_type=STRING):
        result = function(F.col(VALUE))
        columns = result if isinstance(result, tuple) else (result,)
        rows = (
            table(
                spark, struct_of(value=data_type), [{VALUE: value} for value in cases]
            )
            .select(*columns)
            .collect()
        )
        assert (
            dict(
                zip(
                    cases,
                    [
                        tuple(row) if isinstance(result, tuple) else row[0]
                        for row in rows
                    ],
                )
            )
            == cases
        )

    return assert_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    # Python treats four separator control characters as whitespace, but Unicode does not.
    spaces = "".join(
        char
        for char in map(chr, range(0x10000))
        if char.isspace() and not "\x1c" <= char <= "\x1f"
    )
    unchanged = [
        "\N{ZERO WIDTH SPACE}",
        "\x1f",
        "a🚀" * 50_000,
        "a" + " " * 100_000 + "b",
        "",
        None,
    ]
    check(
        text.strip,
        {
            f"{spaces}a \n b{spaces}": "a \n b",
            spaces: "",
            **{value: value for value in unchanged},
        },
    )


def test_fold_accents(check):
    cases = {
        "Coruña Maçanet ß ø ª €": "Coruna Macanet ß ø ª €",
        f"e{COMBINING_ACUTE}É": "eE",
        "": "",
        None: None,
    }
    check(text.fold_accents, cases)


def test_tokenization_matches_unicode_decomposition_for_every_character(check):
    # Unicode versions differ between runtimes, so test only the characters they all support.
    stable_chars = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.ucd_3_2_0.category(char)
        == unicodedata.category(char)
        not in ("Cn", "Cs", "Co")
    ]
    texts = [
        " ".join(f"a{char}b" for char in stable_chars[start : start + 500])
        for start in range(0, len(stable_chars), 500)
    ]
    check(text.words, {value: brute_force.words(value) for value in [*texts, None]})


def test_employer_form_strips_one_legal_suffix(check):
    check(
        text.employer_form,
        {
            "Horno, S.L.": "horno",
            "Horno SA SL": "horno sa",
            "SL": "sl",
            "Horno.png": "horno",
        },
    )


def test_place_from_hyphen(check):
    cases = {
        "Alba - Real": ("Alba", "Real"),
        "Alba-Sur - Real": ("Alba", "Sur"),
        "Alba -": ("Alba", ""),
    }
    check(
        fields.place_from_hyphen,
        {**cases, "Alba": (NO_DATA, NO_DATA), None: (NO_DATA, NO_DATA)},
    )


def test_place_from_comma(check):
    cases = {
        "Alba, Real": ("Alba", "Real"),
        "A, B, C": ("A", "B"),
        "Todo Campo Real": ("Todo Real", "Real"),
        "Todo Real ": ("Todo ", ""),
        " Real ": (" Real ", " Real "),
        None: (NO_DATA, NO_DATA),
    }
    check(fields.place_from_comma, cases)


def test_parse_meta_line(check):
    crawled = date(2025, 9, 6)
    posted = date(2025, 9, 5)
    cases = {
        "Real (Híbrido) - 05/09/2025Nueva30.000€ - 36.000€ b/a": (
            "Real ",
            "Híbrido",
            posted,
            "30.000€ - 36.000€ b/a",
        ),
        "100% remoto - 05/09/2025Actualizada": (
            NO_DATA,
            "100% remoto",
            posted,
            NO_DATA,
        ),
        "Real - 05/09/2025": ("Real", NO_DATA, posted, NO_DATA),
        "Real-05/09/2025Nueva": ("Real", NO_DATA, posted, "ueva"),
        "a) b (c - 05/09/2025": ("a) b ", "", posted, NO_DATA),
        "05/09/2025": ("05/09/202", NO_DATA, posted, NO_DATA),
        "Alba-Sur - 01/09/2025": (NO_DATA, NO_DATA, crawled, NO_DATA),
        "100% remoto - ayer": (NO_DATA, NO_DATA, crawled, NO_DATA),
        None: (NO_DATA, NO_DATA, crawled, NO_DATA),
    }

    def parse_line(line):
        parts = fields.split_meta_line(line)
        return fields.parse_meta_line(
            parts,
            dates.parse_day_month_year(parts.meta_date),
            F.lit(True),
            F.lit(crawled),
        )

    check(parse_line, cases)


def test_parse_list_layout_posting_date(check):
    valid_cases = dict.fromkeys(
        ["desde 05/09/2025", "05/09/2025", "5/9/2025"], date(2025, 9, 5)
    )
    invalid_dates = [
        "31/02/2025",
        "05/09/25",
        " 05/09/2025",
        "05/09/2025\n",
        "2025-09-05",
        "1/1/0000",
        None,
    ]
    invalid_cases = dict.fromkeys(invalid_dates)
    check(
        lambda value: dates.parse_day_month_year(fields.strip_date_prefix(value)),
        valid_cases | invalid_cases,
    )


def test_employer_from_logo(check):
    cases = {
        "/img/logo_HORNO_Sur.svg": "Horno sur",
        "logo_ñu.png": "Ñu.png",
        "a/": "",
        None: NO_DATA,
    }
    check(fields.employer_from_logo, cases)


def test_requirements_text(check):
    check(
        requirements_text,
        {("A", None, "B"): "A -B", ("", "A"): "-A", (): "", None: NO_DATA},
        CARD_TYPES["skills"],
    )


def test_skill_set(check):
    cases = {
        f"SQL -x-y - -{NBSP}sql -Ágil": ["sql", "x-y", "ágil"],
        NO_DATA: [],
        "Sin data": ["sin data"],
        None: [],
    }
    check(skill_set, cases)


def test_business_day_changes_at_local_midnight(check):
    cases = {
        datetime(2024, 2, 7, 3, 59, 59, 999_999, UTC): date(2024, 2, 6),
        datetime(2024, 2, 7, 4, tzinfo=UTC): date(2024, 2, 7),
        # In 2010 the time zone's offset was UTC-04:30 rather than UTC-04:00.
        datetime(2010, 2, 7, 4, 15, tzinfo=UTC): date(2010, 2, 6),
    }
    check(dates.business_day, cases, TIMESTAMP)


def test_parses_date_from_batch_file_name(check):
    valid_cases = dict.fromkeys(
        ["a_b/X_2024-02-05.csv", "X_2024-02-05_copy.csv", "_ 2024-02-05 "],
        date(2024, 2, 5),
    )
    check(
        dates.batch_file_date,
        valid_cases
        | dict.fromkeys(["X_2024-02-05.csv.tmp", "X_2024-2-5.csv", "notes.txt"]),
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    df = spark.createDataFrame(pairs, "x string, y string")
    assert df.select(fingerprint("x", "y")).distinct().count() == len(pairs)


def test_salary_parsing_returns_exact_values_or_nulls(spark):
    cases = {
        "21.500,5 €": (
            Decimal("21500.5"),
            Decimal("21500.5"),
            "year",
            Decimal("21500.5"),
        ),
        "2.000 - 1.000 €/MES": (1000, 2000, "month", 18000),
        "9,75 € b/h al mes": (Decimal("9.75"), Decimal("9.75"), "hour", 17550),
        **dict.fromkeys(
            [
                "30.000",
                "1 2 3 €",
                "1,2,3 €",
                "1234567890123 €",
                "1." * 50_000 + "€",
                None,
            ],
            (None,) * 4,
        ),
    }
    rows = records(
        with_parsed_salary(
            table(
                spark,
                struct_of(salario=STRING),
                [{"salario": salary} for salary in cases],
            )
        )
    )
    assert {row.pop("salario"): tuple(row.values()) for row in rows} == cases
