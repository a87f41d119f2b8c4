"""Tests for CSV batches, collector folders, publishing, validation and working directories."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offerflow.functions.dates import matches_batch_dates
from offerflow.jobs.publish import (
    DeliveryResult,
    DeliveryLog,
    publish,
    publish_changes,
    sync_replica,
)
from offerflow.jobs.validate import ValidationTables
from offerflow.operators import batch_files
from offerflow.schema import BATCH_FILES, OFFER_KEY, OFFERS, SCRAPED_OFFERS
from offerflow.sources import filesystem, folders
from offerflow.sources.batches import BatchStore
from offerflow.sources.folders import CollectorFolders
from offerflow.sources.snapshot import SnapshotStore
from offerflow.sources.staging import WORK_FOLDER
from offerflow.sources.tables import Tables
from offerflow.sources.workspace import get_checkpoint_dir
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_text,
    day,
    timestamp_at,
    load,
    offer,
    scraped,
    table,
    write_files,
)

_CSV_EDGE_CASE_TOKENS = [
    *'a ,"\\\n\r\t#\0🚀',
    "\r\n",
    "\\N",
    "null",
    chr(0xFEFF),
    chr(0xFFFF),
    chr(0x2028),
]


def generate_csv_edge_case_offers(count):
    """Generate synthetic offers whose text fields contain CSV parsing edge cases."""
    rng = Random(5)

    def generate_value():
        return (
            "".join(rng.choices(_CSV_EDGE_CASE_TOKENS, k=rng.randrange(5)))
            if rng.random() < 0.9
            else None
        )

    return [
        {
            "fecha": rng.choice([day(0), None]),
            **{name: generate_value() for name in OFFER_KEY},
        }
        for _ in range(count)
    ]


def audit_csv_texts(spark, *texts):
    files = [
        {"file_path": f"{index}/Uno_2024-02-05.csv", "csv_text": text}
        for index, text in enumerate(texts)
    ]
    return batch_files.audit_files(table(spark, BATCH_FILES, files))


def parse_csv_records(spark, *texts):
    return batch_files.records(audit_csv_texts(spark, *texts)).drop(
        "file_path", "batch_date"
    )


def test_batches_round_trip_and_pass_audit(spark, tmp_path):
    boards = ("Uno", "uno", "", "a/ñ=%", "ñ" * 26, "ñ" * 300)
    rows = scraped(
        {**row, "plataforma": board}
        for row in generate_csv_edge_case_offers(300)
        for board in boards
    )
    store = BatchStore(spark, str(tmp_path))
    store.write(table(spark, SCRAPED_OFFERS, rows))
    assert_same_rows(store.read(), rows)
    assert_same_rows(
        parse_csv_records(
            spark, *[path.read_bytes().decode() for path in tmp_path.rglob("*.csv")]
        ),
        rows,
    )


def test_rerun_overwrites_only_its_own_partition(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    unrelated_rows = [
        offer("other day", day(1)),
        offer("other board", day(0), plataforma=""),
    ]
    store.write(
        table(spark, OFFERS, [offer("first try", day(0)), *unrelated_rows]),
        day_column="fecha",
    )
    store.write(table(spark, OFFERS, [offer("second try", day(0))]), day_column="fecha")
    store.write(table(spark, OFFERS, []), day_column="fecha")
    assert_same_rows(
        store.read().drop("batch_date"), [offer("second try", day(0)), *unrelated_rows]
    )
    assert_same_rows(store.read(day(0), "").drop("batch_date"), unrelated_rows[1:])
    assert store.read(day(2)).isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n\r\n"])
def test_collector_files_are_parsed_losslessly(spark, line_end):
    rows = generate_csv_edge_case_offers(300)
    assert_same_rows(parse_csv_records(spark, csv_text(rows, line_end)), rows)


def test_audit_reports_verdict_and_record_count(spark):
    # The malformed inputs are synthetic.
    cases = {
        HEADER: ("ok", 0),
        f"\n{HEADER}\n\n,,,,,,,,,,,": ("ok", 1),
        '"'
        + HEADER.replace(",", '","')
        + '"\n"2024-02-05",5" nail,a\rb,,,,,,,,,\n"",,,,,,,,,,,': ("ok", 2),
        f"{HEADER}\n2024-02-30,,,,,,,,,,,": ("bad_date", 1),
        f'{HEADER}\n,,,,,,,,,,,"cut off\n': ("unreadable", None),
        f'{HEADER}\n,,,,,,,,,,,"a"b': ("unreadable", None),
        f"{HEADER}\n,,,,,,,,,,,,": ("unreadable", None),
        f"{HEADER}\n \n": ("unreadable", None),
        f"{HEADER},More\n": ("unreadable", None),
    }
    assert {
        row.csv_text: (row.verdict, row.record_count)
        for row in audit_csv_texts(spark, *cases).collect()
    } == cases


def test_large_files_and_long_fields_are_not_truncated(spark):
    rows = [offer('"\n' * 100_000, day(0)), *[offer("a", day(0))] * 30_000]
    assert_same_rows(parse_csv_records(spark, csv_text(rows)), rows)


def test_restore_keeps_all_archived_files_inside_target_directory(
    spark, awkward_dir, tmp_path
):
    archive_df = Tables(spark, awkward_dir).read("batch_files")
    inbox = CollectorFolders.restore(archive_df, str(tmp_path / "in box+"))
    expected = [
        {**row, "csv_text": row["csv_text"] or ""}
        for row in load(awkward_dir, "batch_files")
    ]
    assert_same_rows(inbox.files(), expected)
    assert [path.name for path in tmp_path.iterdir()] == ["in box+"]


def test_restore_handles_long_and_reserved_file_names(spark, tmp_path):
    paths = [
        f"a/{'ñ' * 45}_2024-02-05.csv",
        f"{'🚀' * 200}/{'%' * 200}",
        f"{'x' * 56}..",
        "a",
        "a%@1",
        "b%/c\0",
    ]
    files = [
        {"file_path": path, "landed_at": timestamp_at(1.5), "csv_text": path}
        for path in [*paths, f"{WORK_FOLDER}/x"]
    ]
    assert_same_rows(
        CollectorFolders.restore(
            table(spark, BATCH_FILES, files), str(tmp_path / "in")
        ).files(),
        files,
    )


def test_files_are_listed_lazily_and_filtered_by_date_before_opening(
    spark, tmp_path, monkeypatch
):
    def open_with_date_check(listing, uri, open_files=folders._open_files):
        listing = list(listing)
        assert all(
            "02-05" in path
            for batch in listing
            for path in batch["file_path"].to_pylist()
        )
        return open_files(listing, uri)

    monkeypatch.setattr(folders, "_open_files", open_with_date_check)
    files_df = CollectorFolders(spark, str(tmp_path / "inbox")).files(
        matches_batch_dates("file_path", [day(0)])
    )
    assert files_df.inputFiles() == []
    # Create the directory after building the plan to verify that listing happens at execution time.
    write_files(
        tmp_path / "inbox",
        {"a/Uno_2024-02-05.csv": HEADER, "a/Uno_2024-02-06.csv": HEADER},
    )
    assert [row.csv_text for row in files_df.collect()] == [HEADER]


def test_non_utf8_file_is_marked_unreadable(spark, tmp_path):
    (tmp_path / "Uno_2024-02-05.csv").write_bytes(
        csv_text([offer("Técnico", day(0))]).encode("latin-1")
    )
    assert (
        batch_files.audit_files(CollectorFolders(spark, str(tmp_path)).files())
        .first()
        .verdict
        == "unreadable"
    )


def test_listing_and_lines_cover_files_outside_work_folders(spark, tmp_path):
    files = {"top.log": "one\r\n\nthree\n", "a/b/empty.log": "", "_a/.x": "x"}
    write_files(
        tmp_path, {**files, f"{WORK_FOLDER}/draft": "x", f"a/{WORK_FOLDER}/draft": "x"}
    )
    logs = CollectorFolders(spark, str(tmp_path))
    assert_same_rows(
        logs.listing().select("file_path", "size"),
        [(path, len(text)) for path, text in files.items()],
    )
    expected_lines = [
        ("top.log", 1, "one"),
        ("top.log", 2, ""),
        ("top.log", 3, "three"),
        ("_a/.x", 1, "x"),
    ]
    assert_same_rows(logs.lines(), expected_lines)


def test_publish_isolates_target_failures_and_overwrites_previous_copy(spark, tmp_path):
    (tmp_path / "file").touch()
    targets = {
        "broken": str(tmp_path / "file" / "copy"),
        "good": str(tmp_path / "good"),
    }
    log = DeliveryLog(spark, str(tmp_path / "log"))
    rows = [offer("a", day(0), salario=None), offer("a", day(-1), salario="")]
    publish(
        table(spark, OFFERS, [offer("earlier", day(5))]),
        targets,
        day(0),
        log,
        pause_seconds=0,
    )
    results_df = publish(
        table(spark, OFFERS, rows), targets, day(1), log, pause_seconds=0
    )
    assert_same_rows(
        results_df,
        [
            DeliveryResult("broken", False, 4),
            DeliveryResult("good", True, 1, 2, day(0)),
        ],
    )
    assert_same_rows(spark.read.parquet(targets["good"]), rows)
    assert pq.read_table(targets["good"]).num_rows == 2
    assert (log.last_success("good"), log.last_success("broken")) == (day(1), None)


def test_failed_delivery_preserves_previous_copy(spark, tmp_path, monkeypatch):
    def fail_staged_move(spark, path, new_path, move=filesystem.move):
        if "/staged/" in path:
            raise OSError("made up for the test")
        move(spark, path, new_path)

    previous_rows = [offer("earlier", day(0))]
    log = DeliveryLog(spark, str(tmp_path / "log"))
    targets = {"api": str(tmp_path / "api")}
    new_df = table(spark, OFFERS, [offer("later", day(1))])
    publish(table(spark, OFFERS, previous_rows), targets, day(0), log)
    monkeypatch.setattr(filesystem, "move", fail_staged_move)
    for offers_df in (
        new_df.repartition(2).withColumn(
            "empresa", F.raise_error("stop").cast("string")
        ),
        new_df,
    ):
        assert_same_rows(
            publish(offers_df, targets, day(1), log, pause_seconds=0),
            [DeliveryResult("api", False, 4)],
        )
        assert_same_rows(spark.read.parquet(targets["api"]), previous_rows)


def test_publish_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"home/notes.txt": "mine"})
    log = DeliveryLog(spark, str(tmp_path / "log"))
    offers_df = table(spark, OFFERS, [])
    assert (
        not publish(
            offers_df, {"home": str(tmp_path / "home")}, day(0), log, pause_seconds=0
        )
        .first()
        .ok
    )
    assert (tmp_path / "home/notes.txt").read_text() == "mine"


def test_publish_succeeds_on_retry_after_transient_failure(
    spark, tmp_path, monkeypatch
):
    blocking_file = tmp_path / "flaky"
    blocking_file.touch()
    monkeypatch.setattr(
        "offerflow.jobs.publish.time",
        SimpleNamespace(sleep=lambda _: blocking_file.unlink()),
    )
    log = DeliveryLog(spark, str(tmp_path / "log"))
    results_df = publish(
        table(spark, OFFERS, [offer("a", day(0))]),
        {"flaky": str(blocking_file / "copy")},
        day(0),
        log,
    )
    assert_same_rows(results_df, [DeliveryResult("flaky", True, 2, 1, day(0))])


def test_sync_replica_applies_change_set_idempotently(spark, tmp_path):
    old_days = {"same": 0, "renewed": 0, "expired": 0, "back": 3}
    new_days = {"same": 0, "renewed": 1, "added": 1, "back": 2}
    old, new = [
        [offer(title, day(n), empresa=None) for title, n in days.items()]
        for days in (old_days, new_days)
    ]
    replica = SnapshotStore(spark, str(tmp_path / "copy"))
    replica.replace(table(spark, OFFERS, old), day(0))
    changes_df = publish_changes(
        table(spark, OFFERS, old),
        table(spark, OFFERS, new),
        str(tmp_path / "changes"),
        day(1),
    )
    assert changes_df.count() == 4
    for _ in range(2):
        assert_same_rows(sync_replica(replica, changes_df, day(1)).offers, new)


def test_validation_preserves_valid_rows_and_quarantines_invalid_rows_with_reasons(
    spark, awkward_dir, tmp_path
):
    valid_row, invalid_row = scraped(
        [offer("fine", day(0), empresa=None), offer(" ", None, plataforma="uno")]
    )
    boards_df = Tables(spark, awkward_dir).lookup("boards")
    validation = ValidationTables(spark, str(tmp_path))
    for rows in ([invalid_row, invalid_row], [valid_row, invalid_row]):
        validation.run(table(spark, SCRAPED_OFFERS, rows), boards_df)
    assert_same_rows(validation.valid(), [valid_row])
    assert_same_rows(
        validation.quarantine(),
        [{**invalid_row, "reasons": "no_date,no_title,unknown_board"}],
    )


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_dir_requires_config_on_cluster_and_is_created_in_local_mode():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_checkpoint_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))
