"""End-to-end tests that run CLI commands in realistic sequences."""

import pytest

from offerflow.cli import main
from offerflow.plans import snapshot
from offerflow.sources.snapshot import SnapshotStore
from tests.support import (
    assert_same_rows,
    csv_text,
    day,
    offer,
    records,
    collect_titles_and_dates,
    write_files,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Run a CLI command, replacing ``DATA`` with the input table directory and ``TMP`` with an empty temp directory."""
    return lambda line: main(
        line.replace("DATA", awkward_dir).replace("TMP", str(tmp_path)).split(), spark
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: SnapshotStore(spark, str(tmp_path / name)).current().offers


def test_end_to_end_pipeline_from_scrape_to_publish(
    spark, awkward_dir, run, stored, capsys, tmp_path
):
    for name in ("whole", "stepwise"):
        assert (
            run(f"adopt --snapshot TMP/{name} --base DATA/base_snapshot.parquet") == 0
        )
    assert (
        run(
            "daily-run --data DATA --batches TMP/b1 --snapshot TMP/whole --as-of 2024-02-05"
        )
        == 0
    )
    assert "2024-02-05 merged" in capsys.readouterr().out
    for layout in ("list", "grid", "tile"):
        assert (
            run(
                f"scrape --data DATA --batches TMP/b2 --layout {layout} --day 2024-02-05"
            )
            == 0
        )
    assert (
        run("merge-batches --batches TMP/b2 --snapshot TMP/stepwise --as-of 2024-02-05")
        == 0
    )
    assert (
        run(
            "publish --snapshot TMP/whole --target bad=nowhere://x --target good=TMP/published --pause 0"
        )
        == 1
    )
    assert run("sync --snapshot TMP/whole --copy TMP/synced --changes TMP/changes") == 0

    expected = records(snapshot.daily_run(spark, awkward_dir))
    for name in ("whole", "stepwise", "synced"):
        assert_same_rows(stored(name), expected)
    assert_same_rows(spark.read.parquet(str(tmp_path / "published")), expected)

    (tmp_path / "logs").mkdir()
    assert (
        run(
            "expired --inbox TMP/b1 --logs TMP/logs --as-of 2024-02-26 --out TMP/expired"
        )
        == 0
    )
    batch_paths = [
        [str(path.relative_to(tmp_path / "b1"))]
        for path in (tmp_path / "b1").glob("batch_date=*/*/*.csv")
    ]
    assert batch_paths
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "expired")).select("file_path"), batch_paths
    )


def test_nightly_run_is_idempotent(spark, awkward_dir, run, tmp_path):
    collected_offer = offer("collected", day(0))
    write_files(
        tmp_path / "tree",
        {
            "a/Uno_2024-02-05.csv": csv_text([collected_offer]),
            "a/Dos_2024-02-05.csv": "",
        },
    )
    assert run("adopt --snapshot TMP/db --base DATA/base_snapshot.parquet") == 0
    for _ in range(2):
        assert not run(
            "nightly --data DATA --batches TMP/tree --snapshot TMP/db --target a=TMP/a --as-of 2024-02-05"
        )
    expected = [collected_offer, *records(snapshot.daily_run(spark, awkward_dir))]
    assert_same_rows(spark.read.parquet(str(tmp_path / "a")), expected)
    assert spark.read.parquet(str(tmp_path / "db/skipped_files")).count() == 1


def test_rejected_batch_fails_merge_but_stream_ingests_valid_files(
    spark, run, stored, tmp_path
):
    files = {
        "_a/_2024-02-05.csv": [offer("sound", day(0))],
        "b/Uno_2024-02-05.csv": [offer("misdated", "today")],
    }
    write_files(
        tmp_path / "inbox", {name: csv_text(rows) for name, rows in files.items()}
    )
    write_files(
        tmp_path / "logs",
        {"a/log_Uno_2024-02-11.log": "", "a/log_Uno_2024-02-12.log": ""},
    )
    assert (
        run("merge-inbox --inbox TMP/inbox --snapshot TMP/store --as-of 2024-02-05")
        == 1
    )
    assert run("watch --inbox TMP/inbox --snapshot TMP/store") == 0
    assert collect_titles_and_dates(stored("store")) == [("sound", day(0))]
    assert (
        run(
            "expired --inbox TMP/inbox --logs TMP/logs --as-of 2024-02-26 --out TMP/expired"
        )
        == 0
    )
    expired = spark.read.parquet(str(tmp_path / "expired")).collect()
    assert {row.file_path for row in expired} == {*files, "a/log_Uno_2024-02-11.log"}


def test_reports_row_count_mismatch_between_consecutive_merge_logs(
    spark, run, tmp_path
):
    def make_log(before, after):
        return f"... - [Fusion] - base leída: {before} filas\r\n... - [Fusion] - base guardada: {after} filas\r\n"

    counts = {0: (1, 2), 1: (2, 3), 5: (9, 9)}
    write_files(
        tmp_path / "logs",
        {
            f"a/log_Fusion_{day(offset)}.log": make_log(*pair)
            for offset, pair in counts.items()
        },
    )
    assert run("logs continuity --logs TMP/logs --out TMP/out") == 0
    report_df = spark.read.parquet(str(tmp_path / "out")).select(
        "run_date", "continuous"
    )
    assert_same_rows(report_df, [(day(0), None), (day(1), True), (day(5), False)])


@pytest.mark.parametrize(
    "line",
    [
        "query monitoring.crawl_health --data DATA --out TMP/out",
        "feed new-offers --data DATA --state TMP/state --out TMP/out",
        "catalogue --data DATA --catalogue TMP/out --as-of 2024-02-05",
        "validate --data DATA --validated TMP/out",
        "backfill --data DATA --batches TMP/batches --snapshot TMP/out --base DATA/base_snapshot.parquet",
    ],
)
def test_commands_write_parquet_output(run, tmp_path, line):
    assert run(line) == 0
    assert list((tmp_path / "out").rglob("*.parquet"))


@pytest.mark.parametrize(
    "line",
    [
        "query market.nothing --data DATA",
        "publish --snapshot TMP/none --target a=TMP/a",
    ],
)
def test_invalid_arguments_exit_without_writing_output(run, tmp_path, line):
    with pytest.raises(SystemExit):
        run(line)
    assert not list(tmp_path.iterdir())
