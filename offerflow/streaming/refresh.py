"""Incrementally merge batch files into the snapshot, including late-arriving files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerflow.operators import batch_files
from offerflow.operators.merge import merge_offers
from offerflow.schema import DATE, STRING, struct_of
from offerflow.sources.folders import CollectorFolders
from offerflow.sources.snapshot import SnapshotStore
from offerflow.sources.tables import BATCH_BYTES
from offerflow.sources.workspace import cached
from offerflow.streaming import sinks

REJECTED_FILES_SCHEMA = struct_of(file_path=STRING, batch_date=DATE, verdict=STRING)

# A stream processes and commits its backlog in micro-batches of this many files.
FILES_PER_TRIGGER = 100_000


@dataclass(frozen=True)
class SnapshotRefresh:
    """Keeps ``store`` up to date. Its as-of date is the latest batch date merged so far and never decreases.

    Unlike the daily merge, it can run more than once a day, and an invalid date rejects only the affected file.
    """

    store: SnapshotStore
    inbox: CollectorFolders

    def start(
        self,
        every: str | None = None,
        files_per_trigger: int = FILES_PER_TRIGGER,
        bytes_per_trigger: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Merge available files in micro-batches bounded by count and size, once or at the ``every`` interval."""
        trigger_limits = files_per_trigger, bytes_per_trigger
        if every:
            rate_writer = (
                self.store.spark.readStream.format("rate")
                .option("numPartitions", 1)
                .load()
                .writeStream
            )
            polling_writer = rate_writer.foreachBatch(
                lambda *_: self.start(None, *trigger_limits).awaitTermination()
            )
            return sinks.start(polling_writer, f"{self.store.root}/clock", every)
        arrivals_df = self.inbox.arrivals(
            f"{self.store.root}/arrivals", *trigger_limits
        )
        return sinks.start(
            arrivals_df.writeStream.foreachBatch(self.merge_arrivals),
            self.store.root,
            None,
        )

    def merge_arrivals(self, files_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of files. The merge is idempotent, so replays need no guard."""
        with cached(batch_files.audit_files(files_df)) as audited_df:
            self._set_aside().append(
                batch_id, batch_files.get_rejected_files(audited_df).hint("rebalance")
            )
            valid_df = audited_df.filter(
                (F.col("verdict") == batch_files.OK) & (F.col("record_count") > 0)
            )
            latest_batch_date = valid_df.agg(F.max("batch_date")).first()[0]
            if latest_batch_date is not None:
                snapshot = self.store.current()
                as_of = max(latest_batch_date, snapshot.as_of or latest_batch_date)
                merged_df = merge_offers(
                    snapshot.offers,
                    batch_files.records(audited_df),
                    as_of,
                    buckets=snapshot.buckets,
                )
                self.store.replace(merged_df, as_of, made_from=snapshot)

    def rejected_files(self) -> DataFrame:
        """Return the rejected files, with the rejection reason in ``verdict``."""
        return self._set_aside().read()

    def _set_aside(self) -> sinks.AppendLog:
        return sinks.AppendLog(
            self.store.spark, f"{self.store.root}/rejected", REJECTED_FILES_SCHEMA
        )
