"""Queries that audit, read, write and expire daily batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.functions.dates import matches_batch_dates, batch_date_prefilter
from offerflow.jobs.archive import BatchArchive
from offerflow.jobs.scrape import scrape
from offerflow.jobs.validate import ValidationTables
from offerflow.operators import batch_files, merge
from offerflow.plans import period
from offerflow.schema import OFFER_COLUMNS
from offerflow.sources.batches import BatchStore
from offerflow.sources.folders import CollectorFolders
from offerflow.sources.staging import WORK_FOLDER
from offerflow.sources.tables import Tables
from offerflow.sources.workspace import materialize, new_temp_path


def restore_collector_folders(archive: DataFrame) -> CollectorFolders:
    """Restore the collector folders from their archive table into a new temporary directory."""
    return CollectorFolders.restore(
        archive, new_temp_path(archive.sparkSession, "collectors")
    )


def batch_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch date, validation status and record count of each archived batch file."""
    return batch_files.audit_files(Tables(spark, data_dir).read("batch_files")).select(
        *batch_files.AUDIT_COLUMNS
    )


def batch_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from all valid files in the collector folders and report rejected files in the work folder."""
    collector_folders = restore_collector_folders(
        Tables(spark, data_dir).spread("batch_files")
    )
    audited_files = materialize(
        batch_files.audit_files(collector_folders.files()), "inbox"
    )
    batch_files.get_rejected_files(audited_files).write.parquet(
        f"{collector_folders.root}/{WORK_FOLDER}/skipped_files"
    )
    return batch_files.records(audited_files)


def _audit_files_for_day(tables: Tables, batch_date: date) -> DataFrame:
    date_filter = batch_date_prefilter("file_path", batch_date) & matches_batch_dates(
        "file_path", [batch_date]
    )
    return batch_files.audit_files(tables.read("batch_files").filter(date_filter))


def batch_select_by_date(
    spark: SparkSession, data_dir: str, as_of: date = period.FIRST_DAY
) -> DataFrame:
    """Return the daily delta: the records in all collectors' valid files for ``as_of``, including duplicates."""
    return batch_files.records(
        _audit_files_for_day(Tables(spark, data_dir), as_of)
    ).select(*OFFER_COLUMNS)


def cast_fecha(
    spark: SparkSession, data_dir: str, as_of: date = period.FIRST_DAY
) -> DataFrame:
    """Return each distinct ``Fecha`` string in a day's readable files, with its parsed date and record count.

    A malformed value, which would also fail that day's merge, raises an error that includes the value.
    """
    files = _audit_files_for_day(Tables(spark, data_dir), as_of)
    records = batch_files.parse_raw_records(
        files, verdicts=[batch_files.OK, batch_files.BAD_DATE]
    )
    date_counts = records.groupBy("fecha").agg(F.count("*").alias("record_count"))
    return merge.cast_fecha(
        date_counts.select(F.col("fecha").alias("fecha_text"), "fecha", "record_count")
    )


def batch_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scraped rows as CSV batches, overwrite the latest day's batches, and read everything back."""
    scraped_offers = Tables(spark, data_dir).read("scraped_offers")
    batch_store = BatchStore(spark, new_temp_path(spark, "batches"))
    batch_store.write(scraped_offers)
    latest_batch_date = scraped_offers.agg(F.max("batch_date")).first()[0]
    batch_store.write(scraped_offers.filter(F.col("batch_date") == latest_batch_date))
    return batch_store.read()


def validate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the scraped rows into valid and quarantine tables, and return each row's stored validation result."""
    tables = Tables(spark, data_dir)
    validation = ValidationTables(spark, new_temp_path(spark, "validation"))
    validation.run(tables.read("scraped_offers"), tables.lookup("boards"))
    return validation.verdicts()


def expired_files(
    spark: SparkSession, data_dir: str, as_of: date = period.CLEANUP_DAY
) -> DataFrame:
    """List the batch and log files that are past their retention period, without deleting them."""
    tables = Tables(spark, data_dir)
    return batch_files.find_expired_files(
        tables.read("batch_files"), tables.read("run_logs"), as_of
    )


def batch_archive(
    spark: SparkSession, data_dir: str, as_of: date = period.ARCHIVE_DAY
) -> DataFrame:
    """Stage all collected and scraped batches in one folder, archive the expired ones, and report each outcome."""
    tables = Tables(spark, data_dir)
    collector_folders = restore_collector_folders(tables.spread("batch_files"))
    boards = tables.lookup("boards")
    scrape(
        tables.spread("listing_pages"),
        boards,
        BatchStore(spark, collector_folders.root),
    )
    return BatchArchive(spark, new_temp_path(spark, "archive")).clear(
        collector_folders, boards, as_of
    )
