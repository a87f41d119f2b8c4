"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from offerflow.plans.batches import restore_collector_folders
from offerflow.plans.snapshot import create_store_from_base
from offerflow.sources.tables import Tables, repartition_if_small
from offerflow.sources.workspace import new_temp_path
from offerflow.streaming.crawls import CrawlSessions, FetchRecovery, PageOffers
from offerflow.streaming.offers import ArrivalCounts, NewOffers, OfferExpiry
from offerflow.streaming.refresh import SnapshotRefresh


def refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each valid batch file as it arrives, including late files, and return the snapshot."""
    tables = Tables(spark, data_dir)
    store = create_store_from_base(tables)
    SnapshotRefresh(
        store, restore_collector_folders(tables.spread("batch_files"))
    ).start().awaitTermination()
    return store.current().offers


def stream_page_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from pages as they are archived, applying each crawl's stop condition."""
    tables = Tables(spark, data_dir)
    responses = repartition_if_small(
        tables.stream("listing_pages"), tables.path("listing_pages")
    )
    job = PageOffers(spark, new_temp_path(spark, "page-offers"))
    job.start(responses, tables.lookup("boards")).awaitTermination()
    return job.read()


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each crawl's responses into activity sessions."""
    job = CrawlSessions(spark, new_temp_path(spark, "crawl-sessions"))
    job.start(Tables(spark, data_dir).stream("listing_pages")).awaitTermination()
    return job.read()


def stream_fetch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed fetch to its first successful retry within ten minutes, if any."""
    job = FetchRecovery(spark, new_temp_path(spark, "fetch-recovery"))
    job.start(Tables(spark, data_dir).stream("listing_pages")).awaitTermination()
    return job.read()


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving rows per board and hour."""
    job = ArrivalCounts(spark, new_temp_path(spark, "arrival-counts"))
    job.start(Tables(spark, data_dir).stream("scraped_offers")).awaitTermination()
    return job.read()


def stream_new_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one event per new offer, excluding reposts and offers already in the base snapshot."""
    tables = Tables(spark, data_dir)
    job = NewOffers(spark, new_temp_path(spark, "new-offers"))
    job.start(
        tables.stream("scraped_offers"), tables.read("base_snapshot")
    ).awaitTermination()
    return job.read()


def stream_offer_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit expiry events for offers that were not reposted within the retention period."""
    job = OfferExpiry(spark, new_temp_path(spark, "offer-expiry"))
    job.start(Tables(spark, data_dir).stream("scraped_offers")).awaitTermination()
    return job.read()
