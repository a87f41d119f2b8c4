"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from contextlib import contextmanager

import pytest

from offerflow.jobs.merge import merge_delta
from offerflow.operators.merge import merge_offers
from offerflow.plans import batches, cleaning, market, monitoring
from offerflow.schema import BOARDS, OFFER_KEY, OFFERS
from offerflow.sources.snapshot import SnapshotStore
from offerflow.sources.tables import Tables, read_lookup
from tests.support import (
    assert_same_rows,
    csv_text,
    data_dir,
    day,
    offer,
    table,
    write_parquet,
    write_tables,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def test_merge_shuffles_once_and_pushes_expiry_filter_to_both_scans(tables, plan_of):
    merged_df = merge_offers(
        tables.read("base_snapshot"), tables.read("scraped_offers"), day(13)
    )
    assert plan_of(merged_df).count("Exchange") == 1
    assert (
        plan_of(merged_df, "formatted").count("GreaterThanOrEqual(fecha,2024-01-28)")
        == 2
    )


def test_date_filter_is_pushed_down_without_dropping_matching_files(
    spark, plan_of, tmp_path
):
    paths = [
        "a/Uno_2024-02-05.csv",
        "a/Uno_2024-0.csv2-05",
        "2024-02-05/Uno_2024-02-06.csv",
    ]
    files = [
        {"file_path": path, "csv_text": csv_text([offer(path, day(0))])}
        for path in paths
    ]
    selected_df = batches.batch_select_by_date(
        spark, write_tables(tmp_path, batch_files=files)
    )
    assert re.search(
        r"PushedFilters: .*StringContains\(file_path,2024-02-05\)",
        plan_of(selected_df, "formatted"),
    )
    assert_same_rows(selected_df, [offer(path, day(0)) for path in paths[:2]])


def test_large_snapshot_is_bucketed_and_not_reshuffled_on_merge(
    spark, tmp_path, plan_of
):
    store = SnapshotStore(spark, str(tmp_path / "it's a store"), rows_per_bucket=10)
    base = [offer(str(i), day(-1), empresa=None) for i in range(400)]
    store.adopt(write_parquet(tmp_path / "base.parquet", OFFERS, base))
    deltas = [
        [offer(str(i), day(offset), empresa=None) for i in (offset, 400 + offset)]
        for offset in (0, 1)
    ]
    for offset, delta in enumerate(deltas):
        merge_delta(store, table(spark, OFFERS, delta * 2), day(offset))

    snapshot = store.current()
    assert [store.at(version).buckets for version in (1, 2, 3)] == [None, 40, 40]
    assert_same_rows(snapshot.offers, base[2:] + deltas[0] + deltas[1])
    assert store.table.superseded_folders(keep=1) == [
        store.table.locate(store.at(2).version.parts[0])
    ]

    merged_df = merge_offers(
        snapshot.offers, table(spark, OFFERS, base), day(2), buckets=snapshot.buckets
    )
    plan_above_scan, bucketed_marker, _ = plan_of(
        merged_df.repartition(40, *OFFER_KEY)
    ).partition("Bucketed: true")
    assert bucketed_marker and "Exchange" not in plan_above_scan


def test_lookup_is_broadcast_only_within_size_threshold(spark, tables, plan_of):
    def explain_join(max_bytes):
        boards_df = read_lookup(spark, tables.path("boards"), BOARDS, max_bytes)
        return plan_of(tables.read("scraped_offers").join(boards_df, "plataforma"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in explain_join(
            1_000_000
        ) and "Broadcast" not in explain_join(10)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.conform_offers,
        cleaning.province_repair,
        batches.batch_file_audit,
        batches.batch_select_by_date,
        monitoring.live_offers_daily,
        monitoring.missing_batch_days,
        monitoring.refresh_counts,
        market.cross_board_offers,
        market.offer_search,
        market.salary_amounts,
    ],
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, query, plan_of
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan_of(query(spark, data_dir("sf0.001")))
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(market.top_employers_by_province(spark, data_dir("sf0.001")))
    assert re.search("WindowGroupLimit.*Partial", plan)
