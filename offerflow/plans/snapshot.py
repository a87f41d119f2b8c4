"""Queries for snapshot maintenance and for the individual steps of a merge."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.jobs.daily import backfill, run_daily
from offerflow.jobs.merge import merge_delta, merge_inbox
from offerflow.jobs.publish import publish_changes, sync_replica
from offerflow.operators import batch_files, merge, ranking
from offerflow.plans import period
from offerflow.plans.batches import restore_collector_folders
from offerflow.sources.batches import BatchStore
from offerflow.sources.snapshot import SnapshotStore
from offerflow.sources.tables import Tables
from offerflow.sources.workspace import new_temp_path


def create_store_from_base(tables: Tables) -> SnapshotStore:
    """Create a temporary snapshot store initialized from the base snapshot."""
    store = SnapshotStore(tables.spark, new_temp_path(tables.spark, "snapshot"))
    store.adopt(tables.path("base_snapshot"))
    return store


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the base snapshot and read it as the current version of a new store."""
    return create_store_from_base(Tables(spark, data_dir)).current().offers


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the current snapshot as a new version and read it back."""
    store = create_store_from_base(Tables(spark, data_dir))
    previous = store.current()
    store.replace(previous.offers, previous.as_of, made_from=previous)
    return store.current().offers


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of all valid collector files with the loaded batch history, keeping duplicates."""
    tables = Tables(spark, data_dir)
    file_records = batch_files.records(
        batch_files.audit_files(tables.spread("batch_files"))
    )
    return merge.union_offers(file_records, tables.read("scraped_offers"))


def append_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base snapshot with all scraped rows appended, before retention and deduplication."""
    tables = Tables(spark, data_dir)
    return merge.union_offers(
        tables.checked("base_snapshot"), tables.checked("scraped_offers")
    )


def retain_recent(
    spark: SparkSession, data_dir: str, as_of: date = period.LAST_DAY
) -> DataFrame:
    """Return the postings that are still within the retention period on ``as_of``."""
    return merge.retain_recent(Tables(spark, data_dir).postings(), as_of)


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all postings by offer key, keeping the latest posting date."""
    return merge.keep_latest(Tables(spark, data_dir).postings())


def sort_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all scraped rows from newest to oldest, in a deterministic order for pagination."""
    return ranking.sort_by_recency(
        Tables(spark, data_dir).read("scraped_offers").select("row_id", "fecha")
    )


def _read_batches_through(tables: Tables, last_day: date) -> DataFrame:
    return tables.checked("scraped_offers").filter(F.col("batch_date") <= last_day)


def refresh_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = period.CATCH_UP_DAY
) -> DataFrame:
    """Apply all batches through ``as_of`` in a single merge and return the stored snapshot."""
    tables = Tables(spark, data_dir)
    store = create_store_from_base(tables)
    merge_delta(store, _read_batches_through(tables, as_of), as_of)
    return store.current().offers


def snapshot_changes(
    spark: SparkSession, data_dir: str, as_of: date = period.CATCH_UP_DAY
) -> DataFrame:
    """Publish the change set for ``refresh_snapshot``, apply it to a replica, and return the changes."""
    tables = Tables(spark, data_dir)
    replica = create_store_from_base(tables)
    old_offers = replica.current().offers
    new_offers = merge.refresh(old_offers, _read_batches_through(tables, as_of), as_of)
    changes = publish_changes(
        old_offers, new_offers, new_temp_path(spark, "changes"), as_of
    )
    sync_replica(replica, changes, as_of)
    return changes


def daily_merge(
    spark: SparkSession, data_dir: str, as_of: date = period.FIRST_DAY
) -> DataFrame:
    """Merge one day's files from the collector folders and return the stored snapshot."""
    tables = Tables(spark, data_dir)
    store = create_store_from_base(tables)
    merge_inbox(store, restore_collector_folders(tables.spread("batch_files")), as_of)
    return store.current().offers


def refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    first_day: date = period.FIRST_DAY,
    last_day: date = period.CATCH_UP_DAY,
) -> DataFrame:
    """Replay the daily merges over a date range, skipping late-arriving files, and return the final snapshot."""
    tables = Tables(spark, data_dir)
    store = create_store_from_base(tables)
    merge_inbox(
        store,
        restore_collector_folders(tables.spread("batch_files")),
        first_day,
        last_day,
        on_time_only=True,
    )
    return store.current().offers


def daily_run(
    spark: SparkSession, data_dir: str, as_of: date = period.FIRST_DAY
) -> DataFrame:
    """Run the production pipeline for one day, from archived pages through batches to the stored snapshot."""
    tables = Tables(spark, data_dir)
    store = create_store_from_base(tables)
    batch_store = BatchStore(spark, new_temp_path(spark, "batches"))
    run_daily(
        tables.spread("listing_pages"),
        tables.lookup("boards"),
        batch_store,
        store,
        as_of,
    )
    return store.current().offers


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all batches and the snapshot from the full page archive, and return the stored snapshot."""
    tables = Tables(spark, data_dir)
    store = create_store_from_base(tables)
    batch_store = BatchStore(spark, new_temp_path(spark, "batches"))
    base_offers = store.current().offers
    return backfill(
        tables.spread("listing_pages"),
        tables.lookup("boards"),
        base_offers,
        batch_store,
        store,
    ).offers
