"""Versioned storage for the snapshot of active offers and its last merged date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerflow.schema import OFFER_KEY, OFFERS, require_columns
from offerflow.sources import filesystem
from offerflow.sources.bucketed import read_bucketed, write_bucketed
from offerflow.sources.versioned import Version, VersionedTable

ROWS_PER_BUCKET = 1_000_000
# Below this bucket count, the loss of parallelism outweighs the benefit of avoiding a shuffle.
MIN_BUCKETS = 32


class CorruptSnapshot(OSError):
    """Raised when a snapshot's data files do not match what was committed."""


@dataclass(frozen=True)
class Snapshot:
    """A committed version of the snapshot store."""

    version: Version
    offers: DataFrame

    @property
    def as_of(self) -> date | None:
        """The last merged date, if any."""
        day = self.version.notes.get("as_of")
        return date.fromisoformat(day) if day else None

    @property
    def row_count(self) -> int:
        """The number of committed offers."""
        return self.version.notes.get("rows", 0)

    @property
    def buckets(self) -> int | None:
        """The number of hash buckets, or None if the snapshot is not bucketed."""
        return self.version.notes.get("buckets")

    def covers(self, day: date) -> bool:
        """Return whether ``day`` is on or before the last merged date."""
        return self.as_of is not None and day <= self.as_of


class SnapshotStore:
    """Commits offers and their as-of date atomically, so a date counts as merged exactly when its data is readable.

    Large snapshots are bucketed by offer key, so that a merge shuffles only its delta.
    """

    def __init__(
        self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> None:
        self.spark = spark
        self.root = root
        self.table = VersionedTable(spark, root, OFFERS)
        self._rows_per_bucket = rows_per_bucket

    def current(self) -> Snapshot:
        """Return the latest snapshot, which is empty if nothing has been committed."""
        return self._open(self.table.latest())

    def at(self, version_number: int) -> Snapshot:
        """Return the snapshot at the given version."""
        return self._open(self.table.version(version_number))

    def adopt(self, path: str, as_of: date | None = None) -> Snapshot:
        """Register an external Parquet snapshot as the next version. It is read in place and never modified."""
        row_count = require_columns(self.spark.read.parquet(path), OFFERS).count()
        return self._commit(
            self.table.latest(),
            filesystem.qualify_path(self.spark, path),
            as_of,
            row_count,
        )

    def replace(
        self,
        offers_df: DataFrame,
        as_of: date | None,
        made_from: Snapshot | None = None,
    ) -> Snapshot:
        """Commit ``offers_df`` as the next version. The existing version stays current until the write completes.

        ``made_from`` is the base snapshot, if any. The commit fails if another writer has since replaced it.
        """
        offers_df = require_columns(offers_df, OFFERS)
        parent = made_from.version if made_from else self.table.latest()
        buckets = self._buckets_after(parent)
        if not buckets:
            observation = Observation()
            part = self.table.write_part(
                offers_df.observe(observation, F.count("*").alias("rows"))
            )
            return self._commit(parent, part, as_of, observation.get["rows"])
        part = self.table.new_part()
        write_bucketed(offers_df, self.table.locate(part), OFFER_KEY, buckets)
        return self._commit(
            parent, part, as_of, self.table.read_parts([part]).count(), buckets
        )

    def _buckets_after(self, parent: Version) -> int | None:
        """Choose the next bucket count. Rebucketing costs a full shuffle, so wait until the size doubles or halves."""
        current = parent.notes.get("buckets")
        target = parent.notes.get("rows", 0) // self._rows_per_bucket
        if current and current / 2 <= target <= current * 2:
            return current
        return target if target >= MIN_BUCKETS else None

    def _commit(
        self,
        parent: Version,
        part: str,
        day: date | None,
        row_count: int,
        buckets: int | None = None,
    ) -> Snapshot:
        metadata = {
            "rows": row_count,
            "files": filesystem.count_input_files(self.table.read_parts([part])),
            "buckets": buckets,
        }
        return self._open(
            self.table.commit(parent, [part], as_of=day and day.isoformat(), **metadata)
        )

    def _open(self, version: Version) -> Snapshot:
        if buckets := version.notes.get("buckets"):
            offers_df = read_bucketed(
                self.spark,
                self.table.locate(version.parts[0]),
                OFFERS,
                OFFER_KEY,
                buckets,
            )
        else:
            offers_df = self.table.read_parts(version.parts)
        # A corrupt file fails the scan, but a missing file would silently drop rows.
        if filesystem.count_input_files(offers_df) != version.notes.get("files", 0):
            raise CorruptSnapshot(
                f"version {version.number} of {self.root} no longer has the files it was saved with"
            )
        return Snapshot(version, offers_df)
