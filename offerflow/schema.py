"""The offer schema, input table schemas and business constants shared by all jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Placeholders for fields that a board does not provide. List-layout boards use a lowercase d for work mode.
# Both spellings appear in stored offer keys, so neither may be normalized.
NO_DATA = "Sin Data"
NO_DATA_LIST_MODE = "Sin data"

# The business time zone, retention periods for offers and logs, and the page limit per crawl.
BUSINESS_TIME_ZONE = "America/Caracas"
RETENTION_DAYS = 21
LOG_RETENTION_DAYS = 15
MAX_PAGES = 29

# The header of a CSV batch. Tables use the same column names in lowercase.
CSV_HEADER = (
    "Fecha",
    "Plataforma",
    "Provincia",
    "Localidad",
    "Oferta_Empleo",
    "Salario",
    "Modalidad",
    "Tipo_Contrato",
    "Tipo_Jornada",
    "Experiencia",
    "Empresa",
    "Requisitos",
)
OFFER_COLUMNS = tuple(name.lower() for name in CSV_HEADER)

# Offers have no ID: the text columns form a composite key, compared with exact, null-safe equality.
OFFER_KEY = OFFER_COLUMNS[1:]

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


KEY_TYPES = dict.fromkeys(OFFER_KEY, STRING)
OFFER_TYPES = {"fecha": DATE, **KEY_TYPES}

# Fields extracted from an offer card. Null means the element is absent; '' means it is present but empty.
CARD_TYPES = {
    "has_body": BOOLEAN,
    "title": STRING,
    "employer": STRING,
    "logo_src": STRING,
    "location_text": STRING,
    "date_text": STRING,
    "salary_text": STRING,
    "hours_text": STRING,
    "contract_text": STRING,
    "meta_text": STRING,
    "skills": ArrayType(STRING),
}

OFFERS = struct_of(**OFFER_TYPES)
SCRAPED_OFFERS = struct_of(
    row_id=LONG, batch_date=DATE, landed_at=TIMESTAMP, **OFFER_TYPES
)
BATCH_FILES = struct_of(file_path=STRING, landed_at=TIMESTAMP, csv_text=STRING)
LISTING_PAGES = struct_of(
    response_id=LONG,
    crawl_id=LONG,
    plataforma=STRING,
    crawl_date=DATE,
    fetched_at=TIMESTAMP,
    url=STRING,
    http_status=INT,
    html=STRING,
)
OFFER_CARDS = struct_of(
    card_id=LONG,
    crawl_id=LONG,
    plataforma=STRING,
    layout=STRING,
    crawl_date=DATE,
    page_no=INT,
    card_no=INT,
    **CARD_TYPES,
)
RUN_LOGS = struct_of(file_path=STRING, line_no=INT, line_text=STRING)
BOARDS = struct_of(plataforma=STRING, layout=STRING, base_url=STRING)
PROVINCES = struct_of(provincia=STRING, slug=STRING)


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` to ``schema``, raising on missing or mistyped columns. Input names are case-insensitive."""
    actual = {field.name.lower(): field for field in df.schema}
    mismatches = [
        f"{field.name} {field.dataType.simpleString()}"
        for field in schema
        if field.name not in actual
        or actual[field.name].dataType.simpleString() != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"missing or mistyped columns: {', '.join(mismatches)}")
    if df.columns == schema.names:
        return df
    return df.select(*[actual[name].name for name in schema.names]).toDF(*schema.names)
