"""Clean up the batch folder by archiving the records of expired batches and quarantining the corrupt ones."""

from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerflow.functions.dates import (
    SCRAPED_FILE_PATTERN,
    batch_file_date,
    retention_cutoff,
)
from offerflow.operators import batch_files
from offerflow.schema import (
    BINARY,
    DATE,
    LONG,
    OFFER_TYPES,
    STRING,
    TIMESTAMP,
    struct_of,
)
from offerflow.sources import filesystem
from offerflow.sources.batches import board_partition_name
from offerflow.sources.folders import CollectorFolders
from offerflow.sources.staging import Staging
from offerflow.sources.tables import create_small_dataframe
from offerflow.sources.workspace import materialize

ARCHIVED = "archived"
QUARANTINED = "quarantined"
KEPT = "kept"

_BATCH_FIELDS = {"origin": STRING, "batch_name": STRING, "batch_date": DATE}
_FILE_FIELDS = {"stored_path": STRING, "landed_at": TIMESTAMP, "size": LONG}

RECORD_SCHEMA = struct_of(**_BATCH_FIELDS, **OFFER_TYPES)
QUARANTINE_SCHEMA = struct_of(
    **_BATCH_FIELDS, file_path=STRING, verdict=STRING, content=BINARY
)
OUTCOME_SCHEMA = struct_of(**_BATCH_FIELDS, outcome=STRING, archived_rows=LONG)
_MANIFEST_SCHEMA = struct_of(**_BATCH_FIELDS, **_FILE_FIELDS, outcome=STRING)


def _with_batch_metadata(listing: DataFrame, boards: DataFrame) -> DataFrame:
    """Add batch origin, name and date. Collector batches are named by path, scraped ones ``<board>_<date>.csv``."""
    folder = F.substring_index(
        F.regexp_extract("file_path", SCRAPED_FILE_PATTERN, 1), "=", -1
    )
    board_lookup = boards.select(
        board_partition_name("plataforma").alias("folder"), "plataforma"
    )
    is_scraped = F.col("folder") != ""
    batch_date = batch_file_date("file_path")
    scraped_name = F.concat(
        F.coalesce("plataforma", "folder"),
        F.lit("_"),
        batch_date.cast(STRING),
        F.lit(".csv"),
    )
    batch_columns = {
        "origin": F.when(is_scraped, "scraper").otherwise("collector"),
        "batch_name": F.when(is_scraped, scraped_name).otherwise(F.col("file_path")),
        "batch_date": batch_date,
    }
    enriched = (
        listing.withColumn("folder", folder)
        .join(board_lookup, "folder", "left")
        .withColumns(batch_columns)
    )
    return enriched.drop("folder", "plataforma")


@dataclass(frozen=True)
class BatchArchive:
    """Archive of batches removed from a batch folder. Each run atomically adds a folder under ``<root>/runs``."""

    spark: SparkSession
    root: str

    def records(self, day: date | None = None) -> DataFrame:
        """Return the archived records, including duplicates. If ``day`` is given, read only its partitions."""
        return self._read(f"runs/*/records/day={day or '*'}", RECORD_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the files of corrupt batches with their original bytes and audit verdicts."""
        return self._read("runs/*/quarantine", QUARANTINE_SCHEMA)

    def outcomes(self) -> DataFrame:
        """Return the outcome of every batch as of the last completed run."""
        return self._read("outcomes", OUTCOME_SCHEMA)

    def clear(
        self, folders: CollectorFolders, boards: DataFrame, as_of: date
    ) -> DataFrame:
        """Archive the batches expired on ``as_of``, remove them from ``folders``, and return the ``outcomes``.

        A file is removed only after its copy is committed, and files already in the archive are not saved again,
        so an interrupted run is safe to retry.
        """
        files = materialize(_with_batch_metadata(folders.listing(), boards), "listing")
        is_expired = F.coalesce(
            F.col("batch_date") <= retention_cutoff(as_of), F.lit(False)
        )
        pending_files = files.filter(is_expired).join(
            self._saved_files(), list(_FILE_FIELDS), "left_anti"
        )
        if not pending_files.isEmpty():
            self._save(folders.contents(pending_files))
        folders.withdraw(files.filter(is_expired), "archived")

        retained = files.filter(~is_expired).select(
            *_BATCH_FIELDS, F.lit(KEPT).alias("outcome")
        )
        outcomes = (
            self._saved_files()
            .select(retained.columns)
            .union(retained)
            .distinct()
            .join(
                self.records().groupBy("origin", "batch_name").count(),
                ["origin", "batch_name"],
                "left",
            )
            .select(*retained.columns, F.zeroifnull("count").alias("archived_rows"))
        )
        staging = Staging(self.spark, self.root, "outcomes")
        outcomes.write.parquet(f"{staging.folder}/outcomes")
        staging.swap("outcomes")
        return self.outcomes()

    def _save(self, contents: DataFrame) -> None:
        decoded = contents.withColumn(
            "csv_text", F.try_validate_utf8(F.col("content").cast(STRING))
        )
        audited = materialize(
            batch_files.audit_files(decoded).drop("csv_text"), "expired"
        )
        # A scraped batch may span several files; one corrupt file quarantines the whole batch.
        is_valid_batch = F.every(F.col("verdict") == batch_files.OK).over(
            Window.partitionBy(*_BATCH_FIELDS)
        )
        outcome = (
            F.when(is_valid_batch, ARCHIVED).otherwise(QUARANTINED).alias("outcome")
        )
        manifest = materialize(
            audited.select(*_BATCH_FIELDS, *_FILE_FIELDS, outcome), "expired"
        )
        quarantined_paths = manifest.filter(F.col("outcome") == QUARANTINED).select(
            "stored_path"
        )
        valid_files = audited.join(
            quarantined_paths, "stored_path", "left_anti"
        ).withColumn("csv_text", F.col("content").cast(STRING))

        staging = Staging(self.spark, self.root, "runs")
        run_path = f"runs/{uuid4().hex}"
        records = batch_files.records(
            valid_files.hint("rebalance", "batch_date"), origin=list(_BATCH_FIELDS)
        )
        writer = records.withColumn("day", F.col("batch_date")).write.partitionBy("day")
        writer.parquet(f"{staging.folder}/{run_path}/records")
        quarantined = audited.join(
            quarantined_paths, "stored_path", "left_semi"
        ).select(QUARANTINE_SCHEMA.names)
        quarantined.write.parquet(f"{staging.folder}/{run_path}/quarantine")
        manifest.write.parquet(f"{staging.folder}/{run_path}/files")
        staging.swap(run_path)

    def _saved_files(self) -> DataFrame:
        return self._read("runs/*/files", _MANIFEST_SCHEMA)

    def _read(self, pattern: str, schema: StructType) -> DataFrame:
        if filesystem.find_last_match(self.spark, f"{self.root}/{pattern}") is None:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(f"{self.root}/{pattern}")
        )
