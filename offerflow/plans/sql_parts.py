"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL favors simplicity over scalability and deliberately avoids the library's constants,
so that the tests compare two independent implementations of every rule.
"""

OFFER_KEY_SQL = (
    "plataforma, provincia, localidad, oferta_empleo, salario, modalidad, "
    "tipo_contrato, tipo_jornada, experiencia, empresa, requisitos"
)

POSTINGS = f"""(
    SELECT fecha, {OFFER_KEY_SQL} FROM base_snapshot
    UNION ALL SELECT fecha, {OFFER_KEY_SQL} FROM scraped_offers WHERE fecha IS NOT NULL
)"""

OFFERS = f"(SELECT {OFFER_KEY_SQL}, min(row_id) AS offer_id, max(fecha) AS newest_fecha FROM scraped_offers GROUP BY ALL)"

_SPACES = r"[\s\v\x{85}\p{Z}]+"


def strip(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_SPACES}|{_SPACES}$', '', 'g')"


def missing(text: str) -> str:
    """Build SQL that checks whether the text is null, empty or a placeholder."""
    return f"(coalesce({text}, '') IN ('', 'Sin Data', 'Sin data'))"


def words(text: str) -> str:
    """Build SQL that tokenizes the text into lowercase, unaccented words."""
    return (
        f"regexp_extract_all(lower(strip_accents(coalesce({text}, ''))), '[a-z0-9]+')"
    )


def form(text: str) -> str:
    """Build SQL that normalizes the text by joining its tokens with spaces."""
    return f"coalesce(array_to_string({words(text)}, ' '), '')"


def parse_iso_date(text: str) -> str:
    """Build SQL that parses a yyyy-MM-dd date, returning null if it is invalid."""
    is_iso_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_iso_format} THEN try_cast({text} AS DATE) END"


def parse_filename_date(token_index: int, extension: str) -> str:
    """Build SQL that parses a date from the given '_'-separated token (1-based) of the filename in ``file_path``."""
    return parse_iso_date(
        strip(
            f"replace(string_split(string_split(file_path, '/')[-1], '_')[{token_index}], '{extension}', '')"
        )
    )


def to_business_date(timestamp: str) -> str:
    """Build SQL that converts a timestamp to a date in the business time zone."""
    return f"CAST(timezone('America/Caracas', {timestamp}) AS DATE)"


def date_spine(first_day: str, last_day: str) -> str:
    """Build a subquery with one ``as_of`` row per day from ``first_day`` to ``last_day``, inclusive."""
    return f"(SELECT CAST(unnest(generate_series({first_day}, {last_day}, INTERVAL 1 DAY)) AS DATE) AS as_of)"
