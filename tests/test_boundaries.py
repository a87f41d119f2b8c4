"""Boundary-value tests for each rule, with manually computed expected results."""

import pytest
from pyspark.sql import functions as F

from offerflow.plans import cleaning, market, monitoring, streams
from tests.support import (
    assert_same_rows,
    day,
    timestamp_at,
    offer,
    scraped,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def responses(*fetches):
    """Build response rows for one crawl from (offset in seconds, URL, HTTP status) tuples."""
    crawl = {"crawl_id": 1, "plataforma": "Uno", "crawl_date": day(0)}
    return [
        {
            **crawl,
            "response_id": response_id,
            "fetched_at": timestamp_at(seconds),
            "url": url,
            "http_status": status,
        }
        for response_id, (seconds, url, status) in enumerate(fetches, 1)
    ]


def test_active_interval_continues_after_22_day_gap_and_splits_after_23(run):
    rows = scraped(offer("a", day(offset)) for offset in (0, 22, 22, 45))
    intervals_df = run(monitoring.offer_spells, scraped_offers=rows)
    expected = [(day(0), day(22), day(43), 2), (day(45), day(45), day(66), 1)]
    assert_same_rows(
        intervals_df.select(
            "first_posted", "last_posted", "live_until", "posting_days"
        ),
        expected,
    )


def test_offer_is_active_through_day_21(run):
    base = [offer("a", day(-21), provincia=None)]
    rows = scraped([offer("a", day(2), provincia=None)] * 2)
    expected = [
        (day(offset), None, 1, int(offset == 2)) for offset in (0, *range(2, 24))
    ]
    assert_same_rows(
        run(monitoring.live_offers_daily, base_snapshot=base, scraped_offers=rows),
        expected,
    )


def test_repost_renews_offer_up_to_one_day_past_retention(run):
    # The last day is day 55, so 'a' was last posted 21 days before it and 'b' 22.
    rows = scraped(
        offer(title, day(offset))
        for title, offset in [("a", 12), ("a", 34), ("b", 10), ("b", 33)]
    )
    expected = [
        (7, 0, 0, 2),
        (14, 0, 0, 2),
        (21, 1, 1, 1),
        (28, 2, 2, 0),
        (35, 2, 2, 0),
    ]
    assert_same_rows(run(monitoring.retention_what_if, scraped_offers=rows), expected)


def test_expiry_skips_empty_batch_but_runs_for_undated_rows(run):
    base = [offer("overdue", day(-30)), offer("edge", day(-20))]
    rows = scraped(
        [
            offer("undated", None, batch_date=day(1)),
            offer("new", day(3)),
            offer("new", day(3)),
        ]
    )
    counts_df = run(
        monitoring.refresh_counts, base_snapshot=base, scraped_offers=rows
    ).filter(F.col("as_of") <= day(3))
    expected = [
        (day(0), 2, 0, 2, False),
        (day(1), 2, 1, 1, True),
        (day(2), 1, 0, 1, False),
        (day(3), 1, 2, 1, True),
    ]
    assert_same_rows(counts_df, expected)


def test_province_fuzzy_match_breaks_ties_by_slug(run):
    provinces = [
        {"provincia": "Palencia", "slug": "z"},
        {"provincia": "Valencia", "slug": "a"},
    ]
    provinces.append({"provincia": "Lugo", "slug": "lugo"})
    cases = {
        "Balencia": "Valencia",
        "Palenciaxx": "Palencia",
        "Palenciaxxx": None,
        "Lugos": "Lugo",
        "Luga": None,
    }
    rows = scraped(offer("a", day(0), provincia=text) for text in cases)
    expected = [
        (text, province, "near" if province else "none", 1)
        for text, province in cases.items()
    ]
    assert_same_rows(
        run(cleaning.province_repair, scraped_offers=rows, provinces=provinces),
        expected,
    )


def test_crawl_truncation_breaks_ties_by_card_id_and_stops_at_page_29(run):
    card_specs = [
        (1, 1, True),
        (1, 1, False),
        (1, 2, True),
        (2, 1, False),
        (2, 1, True),
        (2, 28, True),
    ]
    card_specs += [(3, 29, True), (3, 30, True), (3, 31, False)]
    base_card = {
        "plataforma": "Uno",
        "layout": "list",
        "crawl_date": day(0),
        "card_no": 1,
        "title": "a",
    }
    cards = [
        {
            **base_card,
            "card_id": card_id,
            "crawl_id": crawl_id,
            "page_no": page,
            "date_text": f"{4 + is_fresh}/2/2024",
        }
        for card_id, (crawl_id, page, is_fresh) in enumerate(card_specs)
    ]
    expected = [
        (1, 1, "stale_card", 2, 1, 1),
        (2, None, "unfinished", 2, 2, 0),
        (3, None, "page_limit", 3, 1, 1),
    ]
    assert_same_rows(run(cleaning.crawl_truncation, offer_cards=cards), expected)


def test_no_drift_alert_at_exactly_half_the_baseline_fill_rate(run):
    def make_batch(board, offset, filled_count, size):
        return [
            offer("a", day(offset), plataforma=board, salario="1" * (n < filled_count))
            for n in range(size)
        ]

    cases = {
        "half": (7, 3, 9),
        "below": (7, 3, 10),
        "few": (7, 0, 4),
        "too late": (8, 0, 9),
    }
    rows = scraped(
        row
        for board, case in cases.items()
        for row in make_batch(board, 0, 4, 6) + make_batch(board, *case)
    )
    expected = [("below", day(7), "salario", 10, 0.3, 2 / 3)]
    assert_same_rows(run(monitoring.layout_drift_alerts, scraped_offers=rows), expected)


def test_salary_revisions_track_changes_in_daily_maximum(run):
    salaries = [
        (0, "12.000 €"),
        (1, "1.000 € mes"),
        (2, "9.000 €"),
        (2, "12.000,01 €"),
        (2, "12000,01 €"),
        (3, "?"),
    ]
    rows = scraped(offer("a", day(offset), salario=text) for offset, text in salaries)
    assert_same_rows(
        run(market.salary_revisions, scraped_offers=rows),
        [(4, day(2), 12_000.01, day(1), 12_000.0)],
    )


def test_frequent_skill_set_min_support_is_inclusive(run):
    requirements = ["b -a"] * 6 + ["c -d"] * 5 + ["e"] * 1189
    rows = scraped(
        offer(str(i), day(0), requisitos=skills)
        for i, skills in enumerate(requirements)
    )
    assert_same_rows(
        run(market.skill_bundles, scraped_offers=rows), [("a -b", 2, 6, 0.005)]
    )


def test_session_continues_after_gap_of_exactly_300_seconds(run):
    pages = responses(
        (0, "a", 200), (300, "b", None), (300, "c", 500), (600.001, "d", 200)
    )
    expected = [
        (1, timestamp_at(0), timestamp_at(300), 3, 2),
        (1, timestamp_at(600.001), timestamp_at(600.001), 1, 0),
    ]
    assert_same_rows(run(streams.stream_crawl_sessions, listing_pages=pages), expected)


def test_recovery_must_follow_failure_within_600_seconds_inclusive(run):
    failures = [(0, "a", 500), (0, "b", None), (0, "c", 404)]
    pages = responses(
        *failures, (600, "a", 200), (600, "a", 200), (600.001, "b", 200), (0, "c", 200)
    )
    expected = [(1, 500, 4, 600), (2, None, None, None), (3, 404, None, None)]
    assert_same_rows(run(streams.stream_fetch_recovery, listing_pages=pages), expected)
