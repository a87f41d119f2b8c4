"""Helpers for building small tables and comparing results. All rows built by the tests are synthetic."""

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerflow.schema import CSV_HEADER, NO_DATA, OFFER_COLUMNS, OFFER_KEY
from offerflow.sources.tables import TABLE_SCHEMAS

type Record = dict[str, Any]

HEADER = ",".join(CSV_HEADER)


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday 2024-02-05."""
    return date(2024, 2, 5) + timedelta(days=offset)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 20:00 UTC on ``day(0)``."""
    return datetime(2024, 2, 5, 20, tzinfo=UTC) + timedelta(seconds=seconds)


def offer(title: str, fecha: date | None, **overrides: Any) -> Record:
    """Build an offer record with placeholders for unspecified fields."""
    return {
        "fecha": fecha,
        **dict.fromkeys(OFFER_KEY, NO_DATA),
        "plataforma": "Uno",
        "oferta_empleo": title,
        **overrides,
    }


def scraped(offers: Iterable[Record]) -> list[Record]:
    """Add sequential row IDs and ingestion metadata to offers. ``batch_date`` defaults to the offer date."""
    defaults = {"landed_at": timestamp_at(0)}
    return [
        {"row_id": n, "batch_date": row["fecha"] or day(0), **defaults, **row}
        for n, row in enumerate(offers, 1)
    ]


def csv_text(offers: Iterable[Record], line_end: str = "\n") -> str:
    """Serialize offers in the collectors' CSV batch format, quoting fields only where needed."""

    def format_field(value: Any) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [
        HEADER,
        *[
            ",".join(format_field(row[name]) for name in OFFER_COLUMNS)
            for row in offers
        ],
    ]
    return "".join(line + line_end for line in lines)


def write_files(root: Path, files: Mapping[str, str]) -> None:
    """Write text files at the given paths relative to ``root``."""
    for relative_path, text in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(text.encode())


def table(spark: SparkSession, schema: StructType, rows: Iterable[Record]) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, schema: StructType, rows: Iterable[Record]) -> str:
    """Write records to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write every input table to ``folder`` and return its path. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def load(folder: str, name: str) -> list[Record]:
    """Read an input table as a list of records."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[Record]:
    """Collect a DataFrame as a list of records, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def get_shuffle_file_sizes(
    spark: SparkSession, but: Iterable[str] = ()
) -> dict[str, int]:
    """Return the size in bytes of each shuffle file in a local session, excluding the paths in ``but``."""
    sizes, excluded_paths = {}, set(but)
    for root in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in (
            f"{folder}/{name}" for folder, _, names in os.walk(root) for name in names
        ):
            if path.endswith(".data") and path not in excluded_paths:
                with suppress(FileNotFoundError):
                    sizes[path] = os.path.getsize(path)
    return sizes


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return its shuffle bytes, polling because Spark may delete shuffle files before it ends."""
    existing_files = get_shuffle_file_sizes(spark)
    file_sizes = {}
    with ThreadPoolExecutor(1) as pool:
        future, is_done = pool.submit(job), False
        while not is_done:
            is_done = bool(wait([future], timeout=0.05).done)
            file_sizes |= get_shuffle_file_sizes(spark, but=existing_files)
        future.result()
    return sum(file_sizes.values())


def collect_titles_and_dates(offers_df: DataFrame) -> list[tuple[str, date]]:
    """Return sorted (title, date) pairs, which most merge tests use to identify offers."""
    return sorted((row["oferta_empleo"], row["fecha"]) for row in records(offers_df))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    normalized_rows = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized_rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _values_match(left: Any, right: Any) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right


def assert_same_rows(
    actual_df: DataFrame, expected: Iterable[Record | Sequence[Any]]
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    columns = actual_df.columns
    actual_rows = _sort_rows(row.values() for row in records(actual_df))
    expected_rows = _sort_rows(
        [row[name] for name in columns] if isinstance(row, dict) else row
        for row in expected
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    expected = connection.sql(sql)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())
