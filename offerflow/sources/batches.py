"""Storage for the CSV batches that this library writes, partitioned by day and board."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.functions.columns import ColumnOrName
from offerflow.schema import (
    CSV_HEADER,
    DATE,
    OFFER_COLUMNS,
    OFFER_TYPES,
    STRING,
    struct_of,
)
from offerflow.sources import filesystem
from offerflow.sources.staging import Staging
from offerflow.sources.tables import create_small_dataframe

# Each file is audited and read in full by a single task, so large batches are split into multiple files.
MAX_RECORDS_PER_FILE = 50_000

# Values must round-trip exactly, since changing any character changes the offer key. Trimming is disabled.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_STORED_SCHEMA = struct_of(**OFFER_TYPES, batch_date=DATE, board=STRING)
_BATCH_KEY_SCHEMA = struct_of(day=DATE, board=STRING)


def board_partition_name(board: ColumnOrName) -> Column:
    """Build a short, filesystem-safe partition value from a sanitized prefix and a hash of the full board name."""
    prefix = F.regexp_replace(F.left(board, F.lit(40)), "[^0-9A-Za-z]", "-")
    return F.concat_ws("-", prefix, F.hex(F.xxhash64(board)))


@dataclass(frozen=True)
class BatchStore:
    """Batches under ``<root>/batch_date=<day>/board=<board>/``. Each file has a header and all twelve columns.

    The root may also contain collector files. ``CollectorFolders`` lists and reads both kinds.
    """

    spark: SparkSession
    root: str

    def write(
        self,
        offers: DataFrame,
        day_column: str = "batch_date",
        also_replacing: Iterable[tuple[date, str]] = (),
    ) -> None:
        """Write one batch per day and board in ``offers``, overwriting only those partitions.

        The (day, board) partitions in ``also_replacing`` are cleared even if they receive no new rows.
        """
        df = offers.select(
            *[F.col(name.lower()).alias(name) for name in CSV_HEADER],
            F.col(day_column).alias("batch_date"),
            board_partition_name("plataforma").alias("board"),
        )
        staging = Staging(self.spark, self.root, "batches")
        # Unlike a repartition, a rebalance splits a skewed batch across multiple tasks.
        writer = df.hint("rebalance", "batch_date", "board").write.partitionBy(
            "batch_date", "board"
        )
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE).csv(
            staging.folder
        )

        overwrite_dirs = set(self.folders_of(also_replacing))
        for day_dir in filesystem.list_names(
            self.spark, staging.folder, "batch_date=*"
        ):
            if filesystem.exists(self.spark, f"{self.root}/{day_dir}"):
                board_dirs = filesystem.list_names(
                    self.spark, f"{staging.folder}/{day_dir}", "board=*"
                )
                overwrite_dirs |= {f"{day_dir}/{board_dir}" for board_dir in board_dirs}
            else:
                overwrite_dirs = {
                    path for path in overwrite_dirs if not path.startswith(day_dir)
                } | {day_dir}
        for path in sorted(overwrite_dirs):
            staging.swap(path)

    def folders_of(self, batch_keys: Iterable[tuple[date, str]]) -> list[str]:
        """Return the partition paths for the given (day, board) keys, relative to the root."""
        keys = list(batch_keys)
        path_col = F.format_string(
            "batch_date=%s/board=%s",
            F.col("day").cast(STRING),
            board_partition_name("board"),
        )
        rows = (
            create_small_dataframe(self.spark, keys, _BATCH_KEY_SCHEMA)
            .select(path_col)
            .collect()
            if keys
            else []
        )
        return [path for (path,) in rows]

    def days(self) -> list[date]:
        """Return the dates that have a batch partition, in ascending order."""
        day_dirs = filesystem.list_names(self.spark, self.root, "batch_date=????-??-??")
        return sorted(
            date.fromisoformat(day_dir.partition("=")[2]) for day_dir in day_dirs
        )

    def read(self, day: date | None = None, board: str | None = None) -> DataFrame:
        """Read ``batch_date`` and the offer columns, pruning partitions by ``day`` and ``board`` if given.

        A malformed file fails the read. Merges must tolerate such files, so they use ``CollectorFolders`` instead.
        """
        day_dirs = filesystem.list_names(
            self.spark, self.root, f"batch_date={day or '*'}"
        )
        if paths := [f"{self.root}/{day_dir}" for day_dir in day_dirs]:
            # An unquoted empty field is always null. A unique nullValue sentinel preserves "" as an empty string.
            options = {
                "multiLine": True,
                "nullValue": uuid4().hex,
                "mode": "FAILFAST",
                "basePath": self.root,
            }
            df = (
                self.spark.read.schema(_STORED_SCHEMA)
                .options(**_CSV_OPTIONS, **options)
                .csv(paths)
            )
        else:
            df = create_small_dataframe(self.spark, [], _STORED_SCHEMA)
        if board is not None:
            df = df.filter(F.col("board") == board_partition_name(F.lit(board)))
        return df.select("batch_date", *OFFER_COLUMNS)
