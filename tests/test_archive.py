"""Tests that expired batches are moved to the archive or quarantine without loss or duplication."""

import pytest

from offerflow.cli import main
from offerflow.jobs.archive import BatchArchive
from offerflow.plans import batches
from offerflow.schema import OFFERS
from offerflow.sources.batches import BatchStore
from offerflow.sources.folders import CollectorFolders
from offerflow.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    csv_text,
    day,
    offer,
    records,
    table,
    write_files,
)


def test_rerun_after_failure_between_write_and_cleanup_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    folders = CollectorFolders(spark, str(tmp_path / "tree"))
    archive = BatchArchive(spark, str(tmp_path / "archive"))
    expired_offer = offer("old", day(0))
    retained_files = {"a/Uno_2024-02-06.csv": csv_text([]), "a/notes.txt": "stray"}
    write_files(
        tmp_path / "tree",
        {
            "a/Uno_2024-02-05.csv": csv_text([expired_offer, expired_offer]),
            **retained_files,
        },
    )
    # Synthetic corrupt file for this test.
    (tmp_path / "tree/a/Dos_2024-02-05.csv").write_bytes(b"\xff not text")
    BatchStore(spark, folders.root).write(
        table(spark, OFFERS, [offer("older", day(-1))]), day_column="fecha"
    )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(CollectorFolders, "withdraw", None)
        archive.clear(folders, Tables(spark, awkward_dir).lookup("boards"), day(21))
    assert folders.listing().count() == 5
    for _ in range(2):
        command = f"archive --data {awkward_dir} --batches {folders.root} --archive {archive.root} --as-of {day(21)}"
        assert main(command.split(), spark) == 0

    assert_same_rows(folders.files().drop("landed_at"), retained_files.items())
    assert_same_rows(
        archive.records(day(0)).select(OFFERS.names), [expired_offer, expired_offer]
    )
    assert_same_rows(
        archive.quarantine().select("verdict", "content"),
        [("unreadable", b"\xff not text")],
    )
    assert_same_rows(
        archive.outcomes(),
        [
            ("collector", "a/Uno_2024-02-05.csv", day(0), "archived", 2),
            ("collector", "a/Dos_2024-02-05.csv", day(0), "quarantined", 0),
            ("collector", "a/Uno_2024-02-06.csv", day(1), "kept", 0),
            ("collector", "a/notes.txt", None, "kept", 0),
            ("scraper", "Uno_2024-02-04.csv", day(-1), "archived", 1),
        ],
    )
