"""Publish the snapshot to consumers as a full copy or an incremental change set."""

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.operators.changes import apply_changes, diff_snapshots
from offerflow.schema import (
    BOOLEAN,
    DATE,
    INT,
    KEY_TYPES,
    LONG,
    OFFERS,
    STRING,
    SchemaMismatch,
    require_columns,
    struct_of,
)
from offerflow.sources import filesystem
from offerflow.sources.snapshot import Snapshot, SnapshotStore
from offerflow.sources.staging import Staging
from offerflow.sources.tables import create_small_dataframe
from offerflow.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 4
RETRY_DELAY_SECONDS = 150.0

DELIVERY_SCHEMA = struct_of(
    target_name=STRING, ok=BOOLEAN, attempts=INT, row_count=LONG, newest_fecha=DATE
)
CHANGE_SET_SCHEMA = struct_of(
    **KEY_TYPES, change_kind=STRING, old_fecha=DATE, new_fecha=DATE
)


class DeliveryResult(NamedTuple):
    """Delivery outcome for one target. Metrics are read back from the written replica."""

    target_name: str
    ok: bool
    attempts: int
    row_count: int | None = None
    newest_fecha: date | None = None


@dataclass(frozen=True)
class DeliveryLog:
    """Successful delivery dates per target, stored with the publisher so they stay readable during a target outage."""

    spark: SparkSession
    root: str

    @classmethod
    def of(cls, store: SnapshotStore) -> "DeliveryLog":
        """Return the delivery log under the snapshot store's root."""
        return cls(store.spark, f"{store.root}/deliveries")

    def record(self, target: str, day: date) -> None:
        """Record a successful delivery."""
        path = f"{self._folder(target)}/{day}.done"
        if not filesystem.exists(self.spark, path):
            filesystem.create_text_atomically(self.spark, path, "")

    def last_success(self, target: str) -> date | None:
        """Return the date of the target's latest successful delivery, if any."""
        path = filesystem.find_last_match(self.spark, f"{self._folder(target)}/*.done")
        return (
            date.fromisoformat(path.rpartition("/")[2].removesuffix(".done"))
            if path
            else None
        )

    def _folder(self, target: str) -> str:
        return f"{self.root}/target={quote(target, safe='')}"


def _replace_replica(
    offers: DataFrame, location: str, day: date
) -> tuple[int, date | None]:
    """Stage a replica next to ``location``, read back its row count and latest date, then swap it into place."""
    spark = offers.sparkSession
    if filesystem.exists(spark, location) and not filesystem.is_within_size_limit(
        spark, location, 0
    ):
        # Check that the existing data is a previous replica to avoid replacing an unrelated dataset.
        require_columns(spark.read.parquet(location), OFFERS)
    parent, _, name = filesystem.qualify_path(spark, location).rpartition("/")
    staging = Staging(spark, parent, str(day))
    offers.write.parquet(f"{staging.folder}/{name}")
    staged_df = spark.read.schema(OFFERS).parquet(f"{staging.folder}/{name}")
    row_count, latest_date = staged_df.agg(F.count("*"), F.max("fecha")).first()
    staging.swap(name)
    return row_count, latest_date


def _deliver_with_retries(
    offers: DataFrame, name: str, location: str, day: date, pause_seconds: float
) -> DeliveryResult:
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            return DeliveryResult(
                name, True, attempt, *_replace_replica(offers, location, day)
            )
        except (Py4JJavaError, PySparkException, OSError, SchemaMismatch) as error:
            log.warning(
                "delivery to %s failed, attempt %d of %d: %.300s",
                name,
                attempt,
                MAX_ATTEMPTS,
                error,
            )
            if attempt < MAX_ATTEMPTS:
                time.sleep(pause_seconds)
    return DeliveryResult(name, False, MAX_ATTEMPTS)


def publish(
    offers: DataFrame,
    targets: Mapping[str, str],
    day: date,
    delivery_log: DeliveryLog,
    pause_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Write a full copy of ``offers`` to each target sequentially and return one ``DeliveryResult`` row per target.

    Each location is a plain Parquet directory. The previous replica stays in place until the new one is complete,
    then two renames swap them. A target that exhausts its retries is reported as failed and the rest still run.
    """
    spark = offers.sparkSession
    offers = require_columns(offers, OFFERS)
    results = []
    for name, location in targets.items():
        result = _deliver_with_retries(offers, name, location, day, pause_seconds)
        if result.ok:
            delivery_log.record(name, day)
        results.append(result)
    return create_small_dataframe(spark, results, DELIVERY_SCHEMA)


def publish_changes(
    old_df: DataFrame, new_df: DataFrame, location: str, day: date
) -> DataFrame:
    """Write the diff between two snapshots as the next version at ``location`` and return the stored change set."""
    change_feed = VersionedTable(old_df.sparkSession, location, CHANGE_SET_SCHEMA)
    return change_feed.read_parts(
        change_feed.replace(diff_snapshots(old_df, new_df), as_of=day.isoformat()).parts
    )


def sync_replica(replica: SnapshotStore, changes: DataFrame, day: date) -> Snapshot:
    """Apply a published change set to a consumer's replica. This operation is idempotent."""
    base_snapshot = replica.current()
    return replica.replace(
        apply_changes(base_snapshot.offers, changes), day, made_from=base_snapshot
    )
