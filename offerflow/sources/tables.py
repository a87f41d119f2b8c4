"""Readers for the Parquet input tables, always using their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerflow import schema as schemas
from offerflow.sources import filesystem

TABLE_SCHEMAS = {
    "scraped_offers": schemas.SCRAPED_OFFERS,
    "base_snapshot": schemas.OFFERS,
    "batch_files": schemas.BATCH_FILES,
    "listing_pages": schemas.LISTING_PAGES,
    "offer_cards": schemas.OFFER_CARDS,
    "run_logs": schemas.RUN_LOGS,
    "boards": schemas.BOARDS,
    "provinces": schemas.PROVINCES,
}

MAX_BROADCAST_BYTES = 1 << 20

# A stream processes and commits its backlog in micro-batches of this size.
BATCH_BYTES = 256 << 30
# By default the file source ignores files modified more than a week before the latest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_lookup(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Read a lookup table, with a broadcast hint if its files fit in ``max_bytes``; otherwise joins shuffle it."""
    df = spark.read.schema(schema).parquet(path)
    return (
        F.broadcast(df)
        if filesystem.is_within_size_limit(spark, path, max_bytes)
        else df
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if its input files are too small to provide enough splits.

    Intended for jobs with expensive per-row work. A large table already has enough splits and is never shuffled.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    is_small = filesystem.is_within_size_limit(
        spark, path, parallelism * _MIN_SPLIT_BYTES // 2
    )
    return df.repartition(parallelism) if is_small else df


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS
    )
    # The file source rejects a direct path to a single file but accepts a glob that matches it.
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


@dataclass(frozen=True)
class Tables:
    """Reads input tables stored under ``folder`` as ``<name>.parquet``, either a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table lazily with its declared schema, without validating its files."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def checked(self, name: str) -> DataFrame:
        """Read a table and validate that the declared columns exist; ``read`` fills missing columns with nulls."""
        return schemas.require_columns(
            self.spark.read.parquet(self.path(name)), TABLE_SCHEMAS[name]
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work; see ``repartition_if_small``."""
        return repartition_if_small(self.read(name), self.path(name))

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table for joins; see ``read_lookup``."""
        return read_lookup(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream."""
        return stream_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def postings(self) -> DataFrame:
        """Return the union of the base snapshot and all scraped rows, with the twelve offer columns."""
        return self.read("base_snapshot").unionByName(
            self.read("scraped_offers").select(*schemas.OFFER_COLUMNS)
        )
