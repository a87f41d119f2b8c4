"""Streaming jobs over archived responses.

A late response can change the stored results for its crawl. Each micro-batch therefore recomputes the
affected crawls or URLs from its own rows and their stored rows, and upserts only those results.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerflow.operators import crawls, fetches
from offerflow.operators.shuffles import join_skewed
from offerflow.schema import INT, LONG, OFFER_TYPES, STRING, TIMESTAMP, struct_of
from offerflow.sources.workspace import cached
from offerflow.streaming import sinks

PAGE_OFFERS_SCHEMA = struct_of(crawl_id=LONG, page_no=INT, card_no=INT, **OFFER_TYPES)
SESSIONS_SCHEMA = struct_of(
    crawl_id=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    responses=LONG,
    failures=LONG,
)
FETCH_OUTCOMES_SCHEMA = struct_of(
    response_id=LONG, http_status=INT, recovery_id=LONG, wait_seconds=LONG
)
_FETCHES_SCHEMA = struct_of(
    response_id=LONG, crawl_id=LONG, url=STRING, fetched_at=TIMESTAMP, http_status=INT
)


def _get_affected_rows(
    batch_df: DataFrame, stored_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the stored rows that match a row in ``batch_df`` on ``crawl_id`` and any ``extra_keys``.

    A few crawl ID ranges are pushed down to the scan so that it skips the files of old crawls. IDs are binned
    by the log of their distance from the latest ID, so a late response gets its own range.
    """
    crawl_id = F.col("crawl_id")
    max_crawl_id = batch_df.agg(F.max("crawl_id")).first()[0]
    age_bin = F.floor(F.log1p(F.lit(max_crawl_id).cast("double") - crawl_id))
    id_ranges = (
        batch_df.groupBy(age_bin).agg(F.min(crawl_id), F.max(crawl_id)).collect()
    )
    join_keys = ["crawl_id", *extra_keys]
    pruned_df = stored_df.filter(
        reduce(
            or_,
            (crawl_id.between(min_id, max_id) for _, min_id, max_id in id_ranges),
            F.lit(False),
        )
    )
    return join_skewed(
        pruned_df, batch_df.select(join_keys).distinct(), join_keys, "left_semi"
    )


class PageOffers:
    """Maintains each crawl's fresh offers, subject to the stop rule, as its pages arrive in any order."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._offers = sinks.UpsertTable(
            spark, f"{root}/offers", PAGE_OFFERS_SCHEMA, ["crawl_id"]
        )

    def start(
        self, responses_df: DataFrame, boards_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start extracting offers; see ``sinks.start``. Each response body is parsed once and only its cards are kept."""
        parsed_df = crawls.parse_crawls(responses_df, boards_df)
        return sinks.start(
            parsed_df.writeStream.foreachBatch(self.take_in), self._root, every
        )

    def take_in(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of parsed pages."""
        page_log = sinks.AppendLog(self._spark, f"{self._root}/pages", parsed_df.schema)
        appended_df = page_log.append(batch_id, parsed_df)
        offers_df = crawls.counting_offers(
            _get_affected_rows(appended_df, page_log.read())
        )
        self._offers.upsert(
            batch_id, offers_df, touched=appended_df.select("crawl_id").distinct()
        )

    def read(self) -> DataFrame:
        """Return the offers that currently qualify, with their page and card positions."""
        return self._offers.read()


class CrawlSessions:
    """Sessionizes each crawl's responses. Gaps between sessions are stalls."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._sessions = sinks.UpsertTable(spark, root, SESSIONS_SCHEMA, ["crawl_id"])

    def start(
        self, responses_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start sessionizing responses; see ``sinks.start``. The sessions table is the only state."""
        return sinks.start(
            fetches.to_singleton_sessions(responses_df).writeStream.foreachBatch(
                self.take_in
            ),
            self._root,
            every,
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of single-response sessions."""
        if self._sessions.holds(batch_id):
            return
        with cached(fetches.merge_sessions(batch_df)) as new_df:
            stored_df = _get_affected_rows(new_df, self._sessions.read())
            self._sessions.upsert(
                batch_id, fetches.merge_sessions(stored_df.unionByName(new_df))
            )

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self._sessions.read()


class FetchRecovery:
    """Matches each failed fetch to its successful retry within ten minutes, if any."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._fetches = sinks.AppendLog(spark, f"{root}/fetches", _FETCHES_SCHEMA)
        self._outcomes = sinks.UpsertTable(
            spark, f"{root}/outcomes", FETCH_OUTCOMES_SCHEMA, ["response_id"]
        )

    def start(
        self, responses_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start matching failures to retries; see ``sinks.start``."""
        return sinks.start(
            responses_df.select(_FETCHES_SCHEMA.names).writeStream.foreachBatch(
                self.take_in
            ),
            self._root,
            every,
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of responses."""
        appended_df = self._fetches.append(batch_id, batch_df)
        self._outcomes.upsert(
            batch_id,
            fetches.find_recoveries(
                _get_affected_rows(appended_df, self._fetches.read(), "url")
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per failure so far. The recovery columns are null if no matching retry has arrived."""
        return self._outcomes.read()
