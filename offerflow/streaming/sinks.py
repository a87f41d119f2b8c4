"""Sink tables updated by micro-batches, and the shared helper for starting streaming queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from offerflow.schema import BOOLEAN, LONG, struct_of
from offerflow.sources.versioned import VersionedTable

# Each micro-batch writes only its own changes. Once this many folders contain the same number of batches, they are
# compacted into one. This tiered compaction keeps both the folder count and write amplification low.
FOLDERS_PER_COMPACTION = 16


def start(writer: DataStreamWriter, root: str, every: str | None) -> StreamingQuery:
    """Start the query with a trigger interval such as '5 minutes'. Without one, process available data and stop.

    The checkpoint is stored under ``root`` alongside the output, so the two are always moved or reset together.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{root}/progress")
        .trigger(**trigger)
        .start()
    )


class _BatchTable:
    """A versioned table that adds one data folder per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        merge_factor: int = FOLDERS_PER_COMPACTION,
    ) -> None:
        self._table = VersionedTable(spark, root, schema)
        self._per_fold = merge_factor

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed, i.e. is being replayed."""
        return self._table.latest().notes.get("batch_id", -1) >= batch_id

    def _combined(self, parts: Sequence[str]) -> DataFrame:
        return self._table.read_parts(parts)

    def _add(self, batch_id: int, batch_df: DataFrame) -> None:
        version = self._table.latest()
        parts = list(version.parts)
        batch_counts = list(version.notes.get("batches", []))
        tail = slice(-self._per_fold, None)
        while batch_counts and batch_counts[tail] == batch_counts[-1:] * self._per_fold:
            parts[tail] = [self._table.write_part(self._combined(parts[tail]))]
            batch_counts[tail] = [sum(batch_counts[tail])]
        self._table.commit(
            version,
            [*parts, self._table.write_part(batch_df)],
            batch_id=batch_id,
            batches=[*batch_counts, 1],
        )


class AppendLog(_BatchTable):
    """An append-only table that writes each micro-batch exactly once."""

    def append(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Append the batch unless it is a replay, and return its rows read back from storage."""
        if not self.holds(batch_id):
            self._add(batch_id, batch_df)
        return self._table.read_parts(self._table.latest().parts[-1:])

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._table.read()


class UpsertTable(_BatchTable):
    """A table in which each micro-batch replaces all rows for the keys it affects.

    Replays are idempotent, unless the batch was derived from the table's own contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        merge_factor: int = FOLDERS_PER_COMPACTION,
    ) -> None:
        super().__init__(
            spark,
            root,
            StructType([*schema, *struct_of(version=LONG, is_row=BOOLEAN)]),
            merge_factor,
        )
        self._columns = schema.names
        self._key = list(key)

    def upsert(
        self, batch_id: int, batch_df: DataFrame, touched: DataFrame | None = None
    ) -> None:
        """Replace the rows for each key in ``batch_df``. Keys in ``touched`` with no new rows are deleted."""
        changes_df = batch_df.withColumn("is_row", F.lit(True))
        if touched is not None:
            changes_df = changes_df.unionByName(
                touched.withColumn("is_row", F.lit(False)), allowMissingColumns=True
            )
        self._add(
            batch_id,
            changes_df.withColumn(
                "version", F.lit(self._table.latest().number + 1).cast(LONG)
            ),
        )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on the key are pushed down ahead of version resolution."""
        return (
            self._combined(self._table.latest().parts)
            .filter("is_row")
            .select(self._columns)
        )

    def _combined(self, parts: Sequence[str]) -> DataFrame:
        df = self._table.read_parts(parts)
        if len(parts) <= 1:
            return df
        version_rank = F.rank().over(
            Window.partitionBy(self._key).orderBy(F.desc("version"))
        )
        return df.withColumn("age", version_rank).filter(F.col("age") == 1).drop("age")
