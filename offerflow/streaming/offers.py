"""Streaming jobs over scraped rows. All keep their state in Spark's state store."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerflow.functions.dates import days_late, time_bucket
from offerflow.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from offerflow.operators.offers import collect_posting_dates, explode_date_pairs
from offerflow.schema import (
    DATE,
    KEY_TYPES,
    LONG,
    OFFER_KEY,
    RETENTION_DAYS,
    STRING,
    TIMESTAMP,
    struct_of,
)
from offerflow.sources.bucketed import read_bucketed, write_bucketed
from offerflow.sources.versioned import VersionedTable
from offerflow.streaming import sinks

ARRIVAL_COUNTS_SCHEMA = struct_of(
    plataforma=STRING,
    hour_start=TIMESTAMP,
    row_count=LONG,
    late_rows=LONG,
    oldest_batch=DATE,
)
NEW_OFFERS_SCHEMA = struct_of(**KEY_TYPES, row_id=LONG)
_FINGERPRINTS_SCHEMA = struct_of(**dict.fromkeys(FINGERPRINT_COLUMNS, LONG))
_INTERVAL_ENDS_SCHEMA = struct_of(**KEY_TYPES, last_posted=DATE, last_batch=DATE)

_SECONDS_PER_HOUR = 3600
_DAYS_TO_EXPIRY = RETENTION_DAYS + 1


class ArrivalCounts:
    """Counts incoming rows per board and UTC hour, and how many arrived too late for their daily merge."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._counts = sinks.UpsertTable(
            spark, root, ARRIVAL_COUNTS_SCHEMA, ["plataforma", "hour_start"]
        )

    def start(self, scraped_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the aggregation; see ``sinks.start``. The state is one row per board and hour."""
        hour_start = F.timestamp_seconds(
            time_bucket("landed_at", _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
        )
        counts_df = scraped_df.groupBy(
            "plataforma", hour_start.alias("hour_start")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(days_late() > 0).alias("late_rows"),
            F.min("batch_date").alias("oldest_batch"),
        )
        return sinks.start(
            counts_df.writeStream.outputMode("update").foreachBatch(self._store),
            self._root,
            every,
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._counts.read()

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_id, updates_df)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        min_row_ids = (
            pa.table(batch)
            .group_by(list(OFFER_KEY), use_threads=False)
            .aggregate([("row_id", "min")])
        )
        yield from min_row_ids.rename_columns({"row_id_min": "row_id"}).select(
            batch.schema.names
        ).to_batches()


class NewOffers:
    """Emits each offer once, the first time it is seen."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def start(
        self, scraped_df: DataFrame, known_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start emitting offers that are not in ``known_df``; see ``sinks.start``.

        ``known_df`` is read only on the first start. The state is one fingerprint per offer. Streaming
        deduplication has no map-side combine, so each Arrow batch is deduplicated before the shuffle to keep
        a hot key from overloading one task.
        """
        pre_deduped_df = scraped_df.select(NEW_OFFERS_SCHEMA.names).mapInArrow(
            _deduplicate_within_batches, NEW_OFFERS_SCHEMA
        )
        deduped_df = pre_deduped_df.select(
            "*", *fingerprint(*OFFER_KEY)
        ).dropDuplicates(list(FINGERPRINT_COLUMNS))
        new_df = deduped_df.join(
            self._fingerprints(known_df), list(FINGERPRINT_COLUMNS), "left_anti"
        )
        writer = (
            new_df.select(NEW_OFFERS_SCHEMA.names)
            .writeStream.format("parquet")
            .option("path", f"{self._root}/feed")
        )
        return sinks.start(writer, self._root, every)

    def read(self) -> DataFrame:
        """Return all offers emitted so far, each with the ``row_id`` of its source row."""
        return self._spark.read.schema(NEW_OFFERS_SCHEMA).parquet(f"{self._root}/feed")

    def _fingerprints(self, known_df: DataFrame) -> DataFrame:
        """Return known offer fingerprints, written once and bucketed like the state store to avoid per-batch shuffles."""
        fingerprints_df = known_df.select(fingerprint(*OFFER_KEY))
        table = VersionedTable(self._spark, f"{self._root}/known", _FINGERPRINTS_SCHEMA)
        version = table.latest()
        if not version.number:
            part = table.new_part()
            buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            write_bucketed(
                fingerprints_df, table.locate(part), FINGERPRINT_COLUMNS, buckets
            )
            version = table.commit(version, [part], buckets=buckets)
        folder = table.locate(version.parts[0])
        return read_bucketed(
            self._spark,
            folder,
            _FINGERPRINTS_SCHEMA,
            FINGERPRINT_COLUMNS,
            version.notes["buckets"],
        )


class OfferExpiry:
    """Tracks offers that expired because they were not reposted in time, as of the latest batch date seen.

    The table stores the end of each of an offer's active intervals, whether or not it has expired. The as-of date
    can therefore advance without a rewrite, and a late repost replaces only that offer's rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._spell_ends = sinks.UpsertTable(
            spark, root, _INTERVAL_ENDS_SCHEMA, OFFER_KEY
        )

    def start(self, scraped_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start tracking expirations; see ``sinks.start``. The state is each offer's distinct posting dates."""
        offers_df = scraped_df.groupBy(*OFFER_KEY).agg(
            collect_posting_dates(), F.max("batch_date").alias("last_batch")
        )
        return sinks.start(
            offers_df.writeStream.outputMode("update").foreachBatch(self._store),
            self._root,
            every,
        )

    def read(self) -> DataFrame:
        """Return one row per offer and expiration so far, with ``last_posted`` and ``expired_on``."""
        latest_batch_date = self._spell_ends.read().agg(F.max("last_batch")).scalar()
        interval_ends_df = self._spell_ends.read().withColumn(
            "expired_on", F.date_add("last_posted", _DAYS_TO_EXPIRY)
        )
        return interval_ends_df.filter(F.col("expired_on") <= latest_batch_date).drop(
            "last_batch"
        )

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        # Keep one null-dated row for an offer with no dates, because its batches also advance the as-of date.
        dates = F.when(F.size("dates") > 0, F.col("dates")).otherwise(
            F.array(F.lit(None))
        )
        date_pairs_df = updates_df.withColumn("dates", dates).select(
            *OFFER_KEY, "last_batch", explode_date_pairs()
        )
        interval_ends_df = date_pairs_df.filter(
            F.col("next_fecha").isNull()
            | (F.datediff("next_fecha", "fecha") > _DAYS_TO_EXPIRY)
        )
        self._spell_ends.upsert(
            batch_id, interval_ends_df.withColumnRenamed("fecha", "last_posted")
        )
