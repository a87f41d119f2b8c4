"""Tests for the merge logic and the jobs that apply it to a stored snapshot."""

import os
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offerflow.jobs.daily import backfill, run_daily
from offerflow.jobs.merge import MergeReport, MergeOutcome, merge_delta, merge_inbox
from offerflow.jobs.scrape import scrape
from offerflow.operators import merge
from offerflow.schema import CSV_HEADER, OFFERS, SchemaMismatch
from offerflow.sources.batches import BatchStore
from offerflow.sources.folders import CollectorFolders
from offerflow.sources.snapshot import CorruptSnapshot, SnapshotStore
from offerflow.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    csv_text,
    day,
    timestamp_at,
    offer,
    records,
    table,
    collect_titles_and_dates,
    write_files,
    write_parquet,
)

JOB_FAILURE_EXCEPTIONS = (Py4JJavaError, PySparkException)
BASE_OFFERS = [offer("old", day(-21)), offer("young", day(-1))]


@pytest.fixture
def store(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snapshot"))
    store.adopt(write_parquet(tmp_path / "base.parquet", OFFERS, BASE_OFFERS))
    return store


@pytest.fixture
def inbox_of(spark, tmp_path):
    def build_inbox(files):
        write_files(tmp_path / "inbox", files)
        return CollectorFolders(spark, str(tmp_path / "inbox"))

    return build_inbox


def test_merge_upserts_deduplicates_and_expires_offers(spark):
    base = [
        offer("renewed", day(-12)),
        offer("edge", day(-21)),
        offer("expired", day(-22)),
        offer("saved", day(-22)),
    ]
    delta = [
        offer(title, day(0))
        for title in ("renewed", "saved", "twice", "twice", "renewed ")
    ]
    delta += [offer("renewed", day(0), plataforma="Dos"), offer("ahead", day(9))]
    delta += [offer("edge", None), offer("undated", None)]
    merged_df = merge.refresh(
        table(spark, OFFERS, base), table(spark, OFFERS, delta), day(0)
    )
    today_rows = [
        (title, day(0))
        for title in ("renewed", "renewed", "renewed ", "saved", "twice")
    ]
    assert collect_titles_and_dates(merged_df) == [
        ("ahead", day(9)),
        ("edge", day(-21)),
        *today_rows,
    ]


def test_empty_delta_does_not_expire_offers(spark):
    assert_same_rows(
        merge.refresh(
            table(spark, OFFERS, BASE_OFFERS), table(spark, OFFERS, []), day(99)
        ),
        BASE_OFFERS,
    )


def test_incremental_merge_matches_bulk_merge_and_is_idempotent(spark):
    rng = Random(3)

    def generate_batch(offset):
        return [
            offer(rng.choice("abcdefgh"), day(offset - rng.randrange(30)))
            for _ in range(6)
        ]

    deltas_by_date = {
        day(offset): table(spark, OFFERS, generate_batch(offset))
        for offset in (0, 1, 15, 30)
    }
    base_df = incremental_df = table(spark, OFFERS, BASE_OFFERS)
    for as_of, delta_df in deltas_by_date.items():
        incremental_df = merge.merge_offers(incremental_df, delta_df, as_of)
    bulk_df = merge.merge_offers(
        base_df, merge.union_offers(*reversed(deltas_by_date.values())), day(30)
    )
    assert_same_rows(incremental_df, records(bulk_df))
    assert_same_rows(
        merge.merge_offers(bulk_df, deltas_by_date[day(15)], day(30)), records(bulk_df)
    )


def test_cast_fecha_raises_on_malformed_date(spark):
    def cast_dates(*date_strings):
        df = spark.createDataFrame([[text] for text in date_strings], "fecha string")
        return [row.fecha for row in merge.cast_fecha(df).collect()]

    assert cast_dates("2024-02-05", "", None) == [day(0), None, None]
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match="malformed fecha: 2024-02"):
        cast_dates("2024-02")


def test_missing_or_mistyped_columns_raise_schema_mismatch(spark, store, tmp_path):
    valid_df = table(spark, OFFERS, BASE_OFFERS)
    for invalid_df in (
        valid_df.drop("empresa"),
        valid_df.withColumn("fecha", F.col("fecha").cast("string")),
    ):
        with pytest.raises(SchemaMismatch):
            merge_delta(store, invalid_df, day(0))
    valid_df.drop("salario").write.parquet(str(tmp_path / "narrow"))
    with pytest.raises(SchemaMismatch, match="salario"):
        store.adopt(str(tmp_path / "narrow"))


def test_adopt_accepts_capitalised_column_names(spark, store, tmp_path):
    table(spark, OFFERS, BASE_OFFERS[:1]).toDF(*CSV_HEADER).write.parquet(
        str(tmp_path / "capitals")
    )
    assert_same_rows(store.adopt(str(tmp_path / "capitals")).offers, BASE_OFFERS[:1])


def test_missing_snapshot_is_treated_as_empty(spark, tmp_path):
    report = merge_delta(
        SnapshotStore(spark, str(tmp_path / "new")),
        table(spark, OFFERS, BASE_OFFERS * 2),
        day(0),
    )
    assert report == MergeReport(
        day(0), MergeOutcome.MERGED, rows_before=0, rows_in=4, rows_after=2
    )


def test_corrupt_snapshot_fails_merge(spark, store, tmp_path):
    # The corruption is synthetic.
    (tmp_path / "base.parquet").write_text("not Parquet")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        merge_delta(store, table(spark, OFFERS, BASE_OFFERS), day(0))
    assert store.current().as_of is None


def test_missing_data_file_fails_merge_until_snapshot_is_rebuilt(
    spark, store, tmp_path
):
    offers_df = table(spark, OFFERS, BASE_OFFERS)
    store.replace(offers_df.repartition(2), None)
    next((tmp_path / "snapshot").rglob("*.parquet")).unlink()
    with pytest.raises(CorruptSnapshot):
        merge_delta(store, offers_df, day(0))
    assert_same_rows(store.replace(offers_df, None).offers, BASE_OFFERS)


def test_failed_write_preserves_previous_snapshot_and_allows_retry(spark, store):
    delta_df = table(spark, OFFERS, [offer("new", day(1))])
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        merge_delta(
            store,
            delta_df.repartition(2).withColumn(
                "empresa", F.raise_error("stop").cast("string")
            ),
            day(1),
            1,
        )
    assert_same_rows(store.current().offers, BASE_OFFERS)
    assert merge_delta(store, delta_df, day(1)).outcome == MergeOutcome.MERGED
    assert collect_titles_and_dates(store.current().offers) == [
        ("new", day(1)),
        ("young", day(-1)),
    ]
    assert_same_rows(store.at(1).offers, BASE_OFFERS)


def test_commit_from_stale_snapshot_is_rejected(spark, store):
    stale_snapshot = store.current()
    merge_delta(store, table(spark, OFFERS, BASE_OFFERS), day(0))
    with pytest.raises(FileExistsError):
        store.replace(stale_snapshot.offers, day(1), made_from=stale_snapshot)


def test_merge_skips_dates_on_or_before_last_merged_date(spark, store):
    merge_delta(store, table(spark, OFFERS, BASE_OFFERS), day(0))
    for as_of in (day(0), day(-1)):
        assert (
            merge_delta(
                store, table(spark, OFFERS, [offer("more", day(0))]), as_of
            ).outcome
            == MergeOutcome.ALREADY_DONE
        )
    assert_same_rows(store.current().offers, BASE_OFFERS)


# The corruption in these files is synthetic.
FILES = {
    "a/Uno_2024-02-05.csv": csv_text([offer("monday", day(0))] * 2),
    "b/Uno_2024-02-05.csv": csv_text([offer("lost with its file", day(0))])
    + "too,short\n",
    "b/Dos_2024-02-05.csv": "",
    "a/Uno_2024-02-06.csv": csv_text([]),
    "a/Uno_2024-02-07.csv": csv_text([offer("lost with its day", day(2))]),
    "b/Uno_2024-02-07.csv": csv_text([offer("misdated", "07/02/2024")]),
    "a/Uno_2024-02-08.csv": csv_text([offer("thursday", day(3))]),
    "a/notes.txt": "not a batch",
}


def test_date_range_merge_reports_daily_outcomes_and_skipped_files(store, inbox_of):
    report = merge_inbox(store, inbox_of(FILES), day(0), day(4))
    assert report.days == [
        MergeReport(day(0), MergeOutcome.MERGED, 2, 2, 3),
        MergeReport(day(1), MergeOutcome.NO_DATA, 3, 0, 3),
        MergeReport(day(2), MergeOutcome.REFUSED, 3, 0, 3),
        MergeReport(day(3), MergeOutcome.MERGED, 3, 1, 3),
        MergeReport(day(4), MergeOutcome.NO_DATA, 3, 0, 3),
    ]
    assert {
        row["file_path"]: row["verdict"] for row in records(report.skipped_files)
    } == {
        "b/Uno_2024-02-05.csv": "unreadable",
        "b/Dos_2024-02-05.csv": "unreadable",
        "b/Uno_2024-02-07.csv": "bad_date",
    }
    assert [store.at(version).as_of for version in (1, 2, 3)] == [None, day(0), day(3)]


def test_date_range_merge_resumes_after_last_committed_date(store, inbox_of):
    inbox = inbox_of(FILES)
    merge_inbox(store, inbox, day(0))
    assert (
        merge_inbox(store, inbox, day(0), day(3)).days[0].outcome
        == MergeOutcome.ALREADY_DONE
    )
    assert {
        report.outcome for report in merge_inbox(store, inbox, day(0), day(3)).days
    } == {MergeOutcome.ALREADY_DONE}
    assert collect_titles_and_dates(store.current().offers) == [
        ("monday", day(0)),
        ("thursday", day(3)),
        ("young", day(-1)),
    ]


def test_merge_includes_paths_with_underscore_or_dot_prefix(store, inbox_of):
    paths = [
        "a/Uno_2024-02-05.csv",
        "_b/Uno_2024-02-05.csv",
        "a/_2024-02-05.csv",
        ".c/.Uno_2024-02-05.csv",
    ]
    report = merge_inbox(
        store,
        inbox_of({path: csv_text([offer(path, day(0))]) for path in paths}),
        day(0),
    )
    assert (
        report.days == [MergeReport(day(0), MergeOutcome.MERGED, 2, 4, 6)]
        and report.skipped_files.isEmpty()
    )


def test_retrying_rejected_date_reports_each_skipped_file_once_until_fixed(
    spark, store, inbox_of
):
    def read_skipped_paths():
        return sorted(
            row.file_path
            for row in spark.read.parquet(f"{store.root}/skipped_files").collect()
        )

    inbox = inbox_of(FILES)
    monday_skipped_paths = ["b/Dos_2024-02-05.csv", "b/Uno_2024-02-05.csv"]
    for _ in range(3):
        merge_inbox(store, inbox, day(0), day(2))
    assert read_skipped_paths() == [*monday_skipped_paths, "b/Uno_2024-02-07.csv"]
    merge_inbox(store, inbox_of({"b/Uno_2024-02-07.csv": csv_text([])}), day(2))
    assert read_skipped_paths() == monday_skipped_paths


def test_merge_skips_entire_corrupt_batch_and_keeps_valid_batches(
    spark, store, inbox_of, tmp_path, monkeypatch
):
    monkeypatch.setattr("offerflow.sources.batches.MAX_RECORDS_PER_FILE", 1)
    inbox = inbox_of({"a/Uno_2024-02-05.csv": csv_text([offer("collected", day(0))])})
    rows = [
        offer("lost", day(0)),
        offer("lost too", day(0)),
        offer("scraped", day(0), plataforma="Dos"),
    ]
    BatchStore(spark, inbox.root).write(table(spark, OFFERS, rows), day_column="fecha")
    with next(tmp_path.glob("inbox/batch_date=*/board=Uno*/*.csv")).open("a") as file:
        file.write("damage made up for the test\n")

    report = merge_inbox(store, inbox, day(0))
    assert report.days == [MergeReport(day(0), MergeOutcome.MERGED, 2, 2, 4)]
    assert [row["verdict"] for row in records(report.skipped_files)] == [
        "unreadable"
    ] * 2
    assert [title for title, _ in collect_titles_and_dates(store.current().offers)] == [
        "collected",
        "old",
        "scraped",
        "young",
    ]


def test_empty_scrape_clears_only_its_own_partitions(
    spark, awkward_dir, store, tmp_path
):
    tables = Tables(spark, awkward_dir)
    batches = BatchStore(spark, str(tmp_path / "batches"))
    unrelated_rows = [
        offer("other day", day(2)),
        offer("other board", day(1), plataforma="Unlisted"),
    ]
    batches.write(
        table(spark, OFFERS, [offer("bogus", day(1)), *unrelated_rows]),
        day_column="fecha",
    )
    assert (
        run_daily(
            tables.read("listing_pages"),
            tables.lookup("boards"),
            batches,
            store,
            day(1),
        ).rows_in
        == 1
    )
    assert_same_rows(batches.read().drop("batch_date"), unrelated_rows)


def test_on_time_only_excludes_late_arriving_files(store, inbox_of):
    arrival_seconds = {"punctual": 28_799, "late": 28_800}
    inbox = inbox_of(
        {
            f"{name}/Uno_2024-02-05.csv": csv_text([offer(name, day(0))])
            for name in arrival_seconds
        }
    )
    for name, seconds in arrival_seconds.items():
        os.utime(
            f"{inbox.root}/{name}/Uno_2024-02-05.csv",
            (timestamp_at(seconds).timestamp(),) * 2,
        )
    merge_inbox(store, inbox, day(0), on_time_only=True)
    assert [title for title, _ in collect_titles_and_dates(store.current().offers)] == [
        "old",
        "punctual",
        "young",
    ]


def test_interrupted_daily_run_resumes_without_duplicates(
    spark, awkward_dir, store, tmp_path
):
    tables = Tables(spark, awkward_dir)
    scrape_inputs = tables.read("listing_pages"), tables.lookup("boards")
    batches = BatchStore(spark, str(tmp_path / "batches"))
    baseline = BatchStore(spark, str(tmp_path / "untouched"))
    scrape(*scrape_inputs, baseline, day=day(0))
    scrape(*scrape_inputs, batches, board="Uno", day=day(0))
    assert {row["plataforma"] for row in records(batches.read())} == {"Uno"}

    assert (
        run_daily(*scrape_inputs, batches, store, day(0)).rows_in
        == baseline.read().count()
    )
    assert (
        run_daily(*scrape_inputs, batches, store, day(0)).outcome
        == MergeOutcome.ALREADY_DONE
    )
    assert (
        run_daily(*scrape_inputs, batches, store, day(1)).outcome
        == MergeOutcome.NO_DATA
    )
    assert_same_rows(batches.read(), records(baseline.read()))


def test_backfill_removes_rows_from_faulty_run_and_is_idempotent(
    spark, awkward_dir, store, tmp_path
):
    tables = Tables(spark, awkward_dir)
    batches = BatchStore(spark, str(tmp_path / "batches"))
    pages_df = tables.read("listing_pages")
    empty_crawl_df = pages_df.limit(1).withColumns(
        {"crawl_id": F.lit(-1).cast("long"), "crawl_date": F.lit(day(9))}
    )
    pages_df = pages_df.union(empty_crawl_df.withColumn("html", F.lit("")))
    backfill_args = (
        pages_df,
        tables.lookup("boards"),
        store.current().offers,
        batches,
        store,
    )
    snapshot_rows = records(backfill(*backfill_args).offers)
    batch_rows = records(batches.read())

    corrupt_df = table(
        spark, OFFERS, [offer("garbled", day(0)), offer("garbled", day(9))]
    )
    batches.write(corrupt_df, day_column="fecha")
    merge_delta(store, corrupt_df, day(1))
    assert_same_rows(backfill(*backfill_args).offers, snapshot_rows)
    assert_same_rows(batches.read(), batch_rows)
