"""End-to-end pipeline from archived pages to the snapshot, as a daily run or a full backfill."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.jobs.merge import MergeReport, merge_inbox
from offerflow.jobs.publish import RETRY_DELAY_SECONDS, DeliveryLog, publish
from offerflow.jobs.scrape import scrape, write_batches
from offerflow.operators.crawls import fresh_offers
from offerflow.operators.merge import merge_offers
from offerflow.schema import OFFER_COLUMNS
from offerflow.sources.batches import BatchStore
from offerflow.sources.folders import CollectorFolders
from offerflow.sources.snapshot import Snapshot, SnapshotStore
from offerflow.sources.workspace import materialize


def run_daily(
    responses: DataFrame,
    boards: DataFrame,
    batches: BatchStore,
    store: SnapshotStore,
    as_of: date,
) -> MergeReport:
    """Extract one day's offers from all boards, write their batches and merge them into the snapshot.

    Collector files in the same folder are merged too, and corrupt batches from either source are skipped and
    reported. Until the merge is committed, a rerun overwrites the day's scraped batches. After the commit it is
    a no-op.
    """
    if not store.current().covers(as_of):
        scrape(responses, boards, batches, day=as_of)
    return merge_inbox(
        store, CollectorFolders(batches.spark, batches.root), as_of
    ).days[0]


def run_nightly(
    responses: DataFrame,
    boards: DataFrame,
    batches: BatchStore,
    store: SnapshotStore,
    targets: Mapping[str, str],
    as_of: date,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> tuple[MergeReport, DataFrame]:
    """Call ``run_daily``, then publish the snapshot even if unchanged. Return the merge and delivery reports."""
    report = run_daily(responses, boards, batches, store, as_of)
    return report, publish(
        store.current().offers,
        targets,
        as_of,
        DeliveryLog.of(store),
        retry_delay_seconds,
    )


def backfill(
    responses: DataFrame,
    boards: DataFrame,
    base: DataFrame,
    batches: BatchStore,
    store: SnapshotStore,
) -> Snapshot:
    """Rebuild the snapshot and the batches of every archived day, for example after an extraction fix.

    ``base`` is the snapshot from before the archive begins; the store's current contents are not trusted.
    A single merge as of the last day gives the same rows as merging day by day.
    """
    offers = materialize(
        fresh_offers(responses, boards).select(*OFFER_COLUMNS), "backfill"
    )
    as_of = offers.agg(F.max("fecha")).first()[0]
    write_batches(offers, responses, boards, batches)
    return store.replace(merge_offers(base, offers, as_of) if as_of else base, as_of)
