"""Command-line interface. Exits with status 1 if a daily merge is refused or delivery to a target fails."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from offerflow.analytics.catalogue import write_catalogue
from offerflow.analytics.logs import merge_continuity, run_summaries
from offerflow.jobs.archive import BatchArchive
from offerflow.jobs.daily import backfill, run_daily, run_nightly
from offerflow.jobs.merge import MergeReport, MergeOutcome, merge_inbox
from offerflow.jobs.publish import (
    RETRY_DELAY_SECONDS,
    DeliveryLog,
    publish,
    publish_changes,
    sync_replica,
)
from offerflow.jobs.scrape import scrape
from offerflow.jobs.validate import ValidationTables
from offerflow.operators.batch_files import find_expired_files
from offerflow.operators.layouts import LAYOUTS
from offerflow.schema import BUSINESS_TIME_ZONE
from offerflow.session import build_session
from offerflow.sources.batches import BatchStore
from offerflow.sources.folders import CollectorFolders
from offerflow.sources.snapshot import SnapshotStore
from offerflow.sources.tables import Tables
from offerflow.streaming.crawls import CrawlSessions, FetchRecovery, PageOffers
from offerflow.streaming.offers import ArrivalCounts, NewOffers, OfferExpiry
from offerflow.streaming.refresh import SnapshotRefresh

type Arguments = argparse.Namespace


def _show_or_save(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=60)


def _print_reports(*reports: MergeReport) -> int:
    print(*reports, sep="\n")
    return int(any(report.outcome == MergeOutcome.REFUSED for report in reports))


def _print_deliveries(deliveries: DataFrame, args: Arguments) -> int:
    deliveries.show(len(args.target))
    return int(not deliveries.filter("NOT ok").isEmpty())


def _load_page_archive(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, args.data)
    return tables.spread("listing_pages"), tables.lookup("boards")


def _cmd_adopt(spark: SparkSession, args: Arguments) -> None:
    """Initialize the snapshot store from an existing Parquet snapshot, without copying it."""
    print(
        f"{SnapshotStore(spark, args.snapshot).adopt(args.base, args.day).row_count} offers"
    )


def _cmd_scrape(spark: SparkSession, args: Arguments) -> None:
    """Parse archived pages into daily CSV batches."""
    batches = BatchStore(spark, args.batches)
    scrape(
        *_load_page_archive(spark, args),
        batches,
        layout=args.layout,
        board=args.board,
        day=args.day,
    )


def _cmd_merge_batches(spark: SparkSession, args: Arguments) -> int:
    """Merge one day's scraped batches into the snapshot, skipping corrupt ones."""
    report = merge_inbox(
        SnapshotStore(spark, args.snapshot),
        CollectorFolders(spark, args.batches),
        args.as_of,
    )
    _show_or_save(report.skipped_files, args.out)
    return _print_reports(*report.days)


def _cmd_merge_inbox(spark: SparkSession, args: Arguments) -> int:
    """Merge the collectors' CSV files for a day or a date range into the snapshot."""
    store = SnapshotStore(spark, args.snapshot)
    inbox = CollectorFolders(spark, args.inbox)
    report = merge_inbox(
        store, inbox, args.as_of, args.through, on_time_only=args.on_time_only
    )
    _show_or_save(report.skipped_files, args.out)
    return _print_reports(*report.days)


def _cmd_daily_run(spark: SparkSession, args: Arguments) -> int:
    """Scrape all boards for one day and merge the batches into the snapshot."""
    batches = BatchStore(spark, args.batches)
    store = SnapshotStore(spark, args.snapshot)
    return _print_reports(
        run_daily(*_load_page_archive(spark, args), batches, store, args.as_of)
    )


def _cmd_nightly(spark: SparkSession, args: Arguments) -> int:
    """Scrape one day, merge its batches and any collector files in the same folder, and publish the snapshot."""
    batches = BatchStore(spark, args.batches)
    store = SnapshotStore(spark, args.snapshot)
    report, deliveries = run_nightly(
        *_load_page_archive(spark, args),
        batches,
        store,
        dict(args.target),
        args.as_of,
        args.pause,
    )
    return max(_print_reports(report), _print_deliveries(deliveries, args))


def _cmd_backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild all batches and the snapshot from the whole page archive."""
    batches = BatchStore(spark, args.batches)
    store = SnapshotStore(spark, args.snapshot)
    snapshot = backfill(
        *_load_page_archive(spark, args), spark.read.parquet(args.base), batches, store
    )
    print(f"{snapshot.row_count} offers as of {snapshot.as_of}")


def _cmd_watch(spark: SparkSession, args: Arguments) -> None:
    """Merge the collectors' CSV files into the snapshot as they arrive, including late-arriving files."""
    job = SnapshotRefresh(
        SnapshotStore(spark, args.snapshot), CollectorFolders(spark, args.inbox)
    )
    job.start(args.every).awaitTermination()
    _show_or_save(job.rejected_files(), args.out)


def _cmd_publish(spark: SparkSession, args: Arguments) -> int:
    """Publish the full snapshot to each target as plain Parquet."""
    store = SnapshotStore(spark, args.snapshot)
    snapshot = store.current()
    if not snapshot.version.number:
        raise SystemExit(f"no snapshot at {args.snapshot}")
    deliveries = publish(
        snapshot.offers,
        dict(args.target),
        args.as_of,
        DeliveryLog.of(store),
        args.pause,
    )
    return _print_deliveries(deliveries, args)


def _cmd_sync(spark: SparkSession, args: Arguments) -> None:
    """Publish the change set between a consumer's replica and the snapshot, and apply it to the replica."""
    snapshot = SnapshotStore(spark, args.snapshot).current()
    replica = SnapshotStore(spark, args.copy)
    if not snapshot.version.number:
        raise SystemExit(f"no snapshot at {args.snapshot}")
    changes = publish_changes(
        replica.current().offers, snapshot.offers, args.changes, args.as_of
    )
    print(
        f"{changes.count()} changes, {sync_replica(replica, changes, args.as_of).row_count} offers in the copy"
    )


def _cmd_validate(spark: SparkSession, args: Arguments) -> None:
    """Split the scraped rows into valid and quarantine tables."""
    tables = Tables(spark, args.data)
    validation = ValidationTables(spark, args.validated)
    validation.run(tables.read("scraped_offers"), tables.lookup("boards"))
    validation.quarantine().groupBy("reasons").count().show(truncate=False)


def _cmd_catalogue(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the catalogue table with one cleaned record per live vacancy."""
    tables = Tables(spark, args.data)
    catalogue = write_catalogue(
        tables.read("scraped_offers"),
        tables.lookup("provinces"),
        args.as_of,
        args.catalogue,
    )
    print(f"{catalogue.count()} live vacancies")


def _cmd_expired(spark: SparkSession, args: Arguments) -> None:
    """List the batch and log files past their retention period, without deleting them."""
    batches, logs = [
        CollectorFolders(spark, root).listing() for root in (args.inbox, args.logs)
    ]
    _show_or_save(find_expired_files(batches, logs, args.as_of), args.out)


def _cmd_archive_batches(spark: SparkSession, args: Arguments) -> None:
    """Archive the records of expired batches, quarantine the corrupt ones, and remove both from the batch folder."""
    folders = CollectorFolders(spark, args.batches)
    boards = Tables(spark, args.data).lookup("boards")
    BatchArchive(spark, args.archive).clear(folders, boards, args.as_of).groupBy(
        "origin", "outcome"
    ).count().show()


_LOG_REPORTS = {"runs": run_summaries, "continuity": merge_continuity}


def _cmd_logs(spark: SparkSession, args: Arguments) -> None:
    """Report run summaries or merge continuity from the collectors' log files."""
    _show_or_save(
        _LOG_REPORTS[args.report](CollectorFolders(spark, args.logs).lines()), args.out
    )


def _cmd_superseded(spark: SparkSession, args: Arguments) -> None:
    """List the data folders referenced only by old snapshot versions, without deleting them."""
    print(
        *SnapshotStore(spark, args.snapshot).table.superseded_folders(args.keep),
        sep="\n",
    )


# Feed name -> (job class, streaming source table, static lookup tables).
_FEEDS = {
    "page-offers": (PageOffers, "listing_pages", ["boards"]),
    "crawl-sessions": (CrawlSessions, "listing_pages", []),
    "fetch-recovery": (FetchRecovery, "listing_pages", []),
    "arrival-counts": (ArrivalCounts, "scraped_offers", []),
    "new-offers": (NewOffers, "scraped_offers", ["base_snapshot"]),
    "offer-expiry": (OfferExpiry, "scraped_offers", []),
}


def _cmd_feed(spark: SparkSession, args: Arguments) -> None:
    """Update a streaming table, resuming from its last checkpoint."""
    job_class, source_table, lookup_tables = _FEEDS[args.feed]
    tables = Tables(spark, args.data)
    job = job_class(spark, args.state)
    job.start(
        tables.stream(source_table),
        *map(tables.lookup, lookup_tables),
        every=args.every,
    ).awaitTermination()
    _show_or_save(job.read(), args.out)


def _cmd_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query."""
    _show_or_save(args.query(spark, args.data), args.out)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"offerflow.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"offerflow.plans has no {name}") from None


def _parse_named_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not (name and location):
        raise argparse.ArgumentTypeError("expected NAME=LOCATION")
    return name, location


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(ZoneInfo(BUSINESS_TIME_ZONE)).date()
    options = {
        "feed": {"choices": list(_FEEDS)},
        "report": {"choices": list(_LOG_REPORTS)},
        "query": {
            "type": _resolve_query,
            "help": "a function in offerflow.plans, such as market.skill_pairs",
        },
        "--data": {"help": "the folder of the input tables"},
        "--inbox": {"help": "the folder above the collectors' folders of CSV files"},
        "--logs": {"help": "the folder above the collectors' folders of log files"},
        "--batches": {"help": "the folder of the batches that scrape writes"},
        "--snapshot": {"help": "the folder of the snapshot store"},
        "--base": {"help": "a Parquet snapshot to start from"},
        "--copy": {"help": "the folder of the consumer's copy"},
        "--changes": {"help": "the folder of the change sets"},
        "--validated": {"help": "the folder of the valid table and the quarantine"},
        "--archive": {"help": "the folder of the archive of expired batches"},
        "--catalogue": {
            "help": "the folder that holds the catalogue as vacancies.parquet"
        },
        "--state": {"help": "the folder of the feed's tables and progress"},
        "--out": {
            "help": "a new folder for the resulting rows; without it the first are shown"
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": today,
            "help": "the business day (default: today)",
        },
        "--through": {
            "type": date.fromisoformat,
            "help": "go on day by day through this one",
        },
        "--day": {
            "type": date.fromisoformat,
            "help": "the one crawl day to scrape, or the adopted snapshot's day",
        },
        "--layout": {
            "choices": list(LAYOUTS),
            "help": "only the boards of this layout",
        },
        "--board": {"help": "only this board"},
        "--on-time-only": {
            "action": "store_true",
            "help": "ignore files modified after the end of their day",
        },
        "--every": {
            "help": "keep running at an interval such as '5 minutes', instead of stopping when caught up"
        },
        "--target": {
            "type": _parse_named_location,
            "action": "append",
            "metavar": "NAME=LOCATION",
        },
        "--keep": {
            "type": int,
            "default": 7,
            "help": "how many of the newest versions to spare (default: 7)",
        },
        "--pause": {
            "type": float,
            "default": RETRY_DELAY_SECONDS,
            "help": "seconds between attempts",
        },
    }
    parser = argparse.ArgumentParser(prog="offerflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], int | None],
        required: str,
        optional: str = "",
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(option, **options[option]).required = True
        for option in optional.split():
            subparser.add_argument(option, **options[option])

    add_command("adopt", _cmd_adopt, "--snapshot --base", "--day")
    add_command("scrape", _cmd_scrape, "--data --batches", "--layout --board --day")
    add_command(
        "merge-batches", _cmd_merge_batches, "--batches --snapshot", "--as-of --out"
    )
    add_command(
        "merge-inbox",
        _cmd_merge_inbox,
        "--inbox --snapshot",
        "--as-of --through --on-time-only --out",
    )
    add_command("daily-run", _cmd_daily_run, "--data --batches --snapshot", "--as-of")
    add_command(
        "nightly",
        _cmd_nightly,
        "--data --batches --snapshot --target",
        "--as-of --pause",
    )
    add_command("backfill", _cmd_backfill, "--data --batches --snapshot --base")
    add_command("watch", _cmd_watch, "--inbox --snapshot", "--every --out")
    add_command("publish", _cmd_publish, "--snapshot --target", "--as-of --pause")
    add_command("sync", _cmd_sync, "--snapshot --copy --changes", "--as-of")
    add_command("validate", _cmd_validate, "--data --validated")
    add_command("catalogue", _cmd_catalogue, "--data --catalogue", "--as-of")
    add_command("expired", _cmd_expired, "--inbox --logs", "--as-of --out")
    add_command(
        "archive", _cmd_archive_batches, "--data --batches --archive", "--as-of"
    )
    add_command("logs", _cmd_logs, "report --logs", "--out")
    add_command("superseded", _cmd_superseded, "--snapshot", "--keep")
    add_command("feed", _cmd_feed, "feed --data --state", "--every --out")
    add_command("query", _cmd_query, "query --data", "--out")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    return args.run(spark or build_session(), args) or 0
