"""Merge daily batches into the stored snapshot, at most once per batch date."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from offerflow.functions.dates import SCRAPED_FILE_PATTERN, matches_batch_dates
from offerflow.operators import batch_files
from offerflow.operators.merge import merge_offers
from offerflow.sources.folders import CollectorFolders
from offerflow.sources.snapshot import Snapshot, SnapshotStore
from offerflow.sources.staging import Staging
from offerflow.sources.workspace import materialize

log = logging.getLogger(__name__)


class MergeOutcome(StrEnum):
    """The outcome of a daily merge. Only ``MERGED`` changes the snapshot or expires offers."""

    MERGED = "merged"
    ALREADY_DONE = "already_done"
    NO_DATA = "no_data"
    REFUSED = "refused"


@dataclass(frozen=True)
class MergeReport:
    """A daily merge's outcome, its input row count, and the snapshot's row counts before and after."""

    as_of: date
    outcome: MergeOutcome
    rows_before: int
    rows_in: int
    rows_after: int

    def __str__(self) -> str:
        counts = f"{self.rows_before} rows before, {self.rows_in} in, {self.rows_after} after"
        return f"{self.as_of} {self.outcome}: {counts}"


@dataclass(frozen=True)
class InboxReport:
    """A merge report for each day, and the audit rows of the skipped files."""

    days: list[MergeReport]
    skipped_files: DataFrame


def _build_merge_report(
    as_of: date,
    outcome: MergeOutcome,
    before: Snapshot,
    after: Snapshot,
    rows_in: int = 0,
) -> MergeReport:
    report = MergeReport(as_of, outcome, before.row_count, rows_in, after.row_count)
    log.log(
        logging.WARNING if outcome == MergeOutcome.REFUSED else logging.INFO,
        "%s",
        report,
    )
    return report


def merge_delta(
    store: SnapshotStore, delta: DataFrame, as_of: date, rows_in: int | None = None
) -> MergeReport:
    """Merge ``delta`` into the snapshot for ``as_of``, unless the snapshot covers that day or the delta is empty.

    Pass the delta's row count as ``rows_in``, if known, to avoid a ``count()`` action.
    """
    before = store.current()
    merged = merge_offers(before.offers, delta, as_of, buckets=before.buckets)
    if before.covers(as_of):
        return _build_merge_report(as_of, MergeOutcome.ALREADY_DONE, before, before)
    rows_in = delta.count() if rows_in is None else rows_in
    if not rows_in:
        return _build_merge_report(as_of, MergeOutcome.NO_DATA, before, before)
    return _build_merge_report(
        as_of,
        MergeOutcome.MERGED,
        before,
        store.replace(merged, as_of, made_from=before),
        rows_in,
    )


@dataclass(frozen=True)
class _AuditResult:
    """Audited files, with the distinct verdicts and the number of records to merge for each batch date."""

    files: DataFrame
    verdicts: set[tuple[date, str]]
    rows: dict[date, int]


def _audit_days(
    inbox: CollectorFolders, days: list[date], on_time_only: bool
) -> _AuditResult:
    """Audit and materialize the files for ``days`` in one read, so concurrent writes cannot change what is merged."""
    date_filter = matches_batch_dates("file_path", days)
    audited = batch_files.audit_files(
        inbox.files(
            date_filter & batch_files.landed_on_time() if on_time_only else date_filter
        )
    )

    # The observed metrics stay small: at most a few values per day and board.
    is_ok = F.col("verdict") == batch_files.OK
    scraped_batch = F.regexp_extract("file_path", SCRAPED_FILE_PATTERN, 1)
    metric_exprs = {
        "verdicts": F.collect_set(F.concat_ws(" ", "batch_date", "verdict")),
        "damaged": F.collect_set(F.when(~is_ok, scraped_batch)),
        **{
            str(day): F.sum(
                F.when(is_ok & (F.col("batch_date") == day), F.col("record_count"))
            )
            for day in days
        },
    }
    observation = Observation()
    observed = audited.observe(
        observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
    )
    files = materialize(observed, "inbox", ["batch_date"] if len(days) > 1 else [])
    metrics = observation.get
    verdicts = {
        (date.fromisoformat(day), verdict)
        for day, verdict in map(str.split, metrics["verdicts"])
    }
    row_counts = {day: metrics[str(day)] for day in days}

    if corrupt_batches := [folder for folder in metrics["damaged"] if folder]:
        # A scraped batch may span several files; skip all of them if any is corrupt.
        in_corrupt_batch = is_ok & scraped_batch.isin(corrupt_batches)
        files = files.withColumn(
            "verdict",
            F.when(in_corrupt_batch, batch_files.UNREADABLE).otherwise(files.verdict),
        )
        row_counts = dict(
            files.filter(is_ok).groupBy("batch_date").sum("record_count").collect()
        )
    return _AuditResult(files, verdicts, row_counts)


def _record_skipped_files(
    store: SnapshotStore, audit: _AuditResult, days: list[date]
) -> DataFrame:
    """Overwrite the partitions for ``days`` in the store's ``skipped_files`` table."""
    skipped = batch_files.get_rejected_files(audit.files)
    staging = Staging(store.spark, store.root, "skipped_files")
    if any(verdict != batch_files.OK for _, verdict in audit.verdicts):
        skipped.write.partitionBy("batch_date").parquet(
            f"{staging.folder}/skipped_files"
        )
        log.warning("some files were skipped, see %s/skipped_files", store.root)
    for day in days:
        staging.swap(f"skipped_files/batch_date={day}")
    return skipped


def merge_inbox(
    store: SnapshotStore,
    inbox: CollectorFolders,
    start_date: date,
    end_date: date | None = None,
    *,
    on_time_only: bool = False,
) -> InboxReport:
    """Merge the batches from ``start_date`` to ``end_date`` inclusive, committing each day separately.

    Both collector and ``scrape`` batches are included. Unreadable batches are skipped entirely, and one malformed
    date rejects its whole day. Rejected files are recorded once each in the store's ``skipped_files`` table. With
    ``on_time_only``, files that arrived after their batch date are ignored, as if the merge had run that evening.
    """
    days = [
        start_date + timedelta(days=offset)
        for offset in range(((end_date or start_date) - start_date).days + 1)
    ]
    initial_snapshot = store.current()
    pending_days = [day for day in days if not initial_snapshot.covers(day)]
    audit = _audit_days(inbox, pending_days, on_time_only)
    skipped = _record_skipped_files(store, audit, pending_days)
    records = batch_files.records(audit.files)

    def merge_day(day: date) -> MergeReport:
        if (day, batch_files.BAD_DATE) in audit.verdicts:
            snapshot = store.current()
            return _build_merge_report(day, MergeOutcome.REFUSED, snapshot, snapshot)
        return merge_delta(
            store,
            records.filter(F.col("batch_date") == day),
            day,
            audit.rows.get(day) or 0,
        )

    return InboxReport([merge_day(day) for day in days], skipped)
