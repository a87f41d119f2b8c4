"""Test sketches against their error bounds, and models against baselines on held-out offers."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from math import isfinite
from statistics import mean, median

import pytest

from offerflow.models import occupations, pay, volume
from offerflow.plans import estimates, market, market_sql, monitoring, monitoring_sql
from offerflow.schema import BOARDS, SCRAPED_OFFERS
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    data_dir,
    day,
    connect_duckdb,
    load,
    offer,
    records,
    scraped,
    table,
    write_tables,
)

RECENT_DATE = date(2024, 3, 18)
WORK_MODES = ("Presencial", "Híbrido", "100% remoto")


@cache
def offers_in(folder):
    salaries = dict(
        connect_duckdb(folder)
        .sql(f"SELECT row_id, annual_eur FROM ({market_sql.SALARY_AMOUNTS})")
        .fetchall()
    )
    return [
        {**row, "pay": salaries[row["offer_id"]]}
        for row in brute_force.offers(load(folder, "scraped_offers"))
    ]


def split(folder, get_label):
    """Return the training labels, the held-out labels by offer ID, and the IDs of all non-training offers."""
    labels = {row["offer_id"]: get_label(row) for row in offers_in(folder)}
    historical_ids = {
        row["offer_id"]
        for row in offers_in(folder)
        if row["batch_days"][0] < RECENT_DATE
    }
    labeled_ids = {offer_id for offer_id, value in labels.items() if value is not None}
    train_ids = labeled_ids & historical_ids
    return (
        [labels[n] for n in train_ids],
        {n: labels[n] for n in labeled_ids - historical_ids},
        sorted(set(labels) - train_ids),
    )


def test_approx_live_offers_within_error_bounds(spark, folder):
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(folder)
        .sql(monitoring_sql.LIVE_OFFERS_BY_BOARD)
        .fetchall()
    }
    rows = monitoring.approx_live_offers(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(exact.keys())
    assert all(
        row[2:] == pytest.approx(exact[row[:2]], rel=0.05, abs=2) for row in rows
    )


def test_approx_salary_by_skill_within_rank_error_bounds(spark, folder):
    exact = dict(connect_duckdb(folder).sql(market_sql.AMOUNTS_BY_SKILL).fetchall())
    rows = market.approx_salary_by_skill(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (skill, len(amounts)) for skill, amounts in exact.items()
    )
    for skill, count, *quantiles in rows:
        for probability, amount in zip((0.1, 0.5, 0.9), quantiles):
            ranks = range(
                bisect_left(exact[skill], amount) + 1,
                bisect_right(exact[skill], amount) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", None])
def test_approx_top_titles_within_error_bounds(spark, awkward_dir, scale):
    folder = data_dir(scale) if scale else awkward_dir
    exact = dict(connect_duckdb(folder).sql(market_sql.TITLE_COUNTS).fetchall())
    total = sum(exact.values())
    approx_counts = dict(market.approx_top_titles(spark, folder).collect())
    assert {title for title, count in exact.items() if count >= total / 500} <= set(
        approx_counts
    )
    assert all(
        exact[title] >= total / 1000 >= abs(count - exact[title])
        for title, count in approx_counts.items()
    )


def test_salary_model_halves_mae_of_median_baseline(spark, folder):
    train_labels, held_out, expected_ids = split(folder, lambda row: row["pay"])
    rows = estimates.salary_estimate(spark, folder).collect()
    assert sorted(row.offer_id for row in rows) == expected_ids
    assert all(isfinite(row.estimated_eur) and row.estimated_eur > 0 for row in rows)
    if len(train_labels) >= 2000:
        predictions = dict(rows)
        baseline = median(train_labels)
        mae = mean(abs(predictions[n] - salary) for n, salary in held_out.items())
        assert mae <= mean(abs(baseline - salary) for salary in held_out.values()) / 2


def test_work_mode_accuracy_beats_majority_baseline_by_10_points(spark, folder):
    train_labels, held_out, expected_ids = split(
        folder, lambda row: row["modalidad"] if row["modalidad"] in WORK_MODES else None
    )
    rows = estimates.work_mode_estimate(spark, folder).collect()
    assert sorted(row.offer_id for row in rows) == expected_ids
    assert {row.estimated_mode for row in rows} <= set(WORK_MODES)
    if len(train_labels) >= 2000:
        predictions = dict(rows)
        majority_class = Counter(train_labels).most_common(1)[0][0]
        assert (
            mean(
                (predictions[n] == mode) - (majority_class == mode)
                for n, mode in held_out.items()
            )
            >= 0.10
        )


def test_skill_suggestions_double_precision_of_popularity_baseline(spark, folder):
    train_labels, held_out, expected_ids = split(
        folder, lambda row: brute_force.skills(row["requisitos"]) or None
    )
    counts = Counter(skill for skills in train_labels for skill in skills)
    rows = estimates.skill_suggestions(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, rank) for n in expected_ids for rank in range(1, 6)
    ]
    suggestions = defaultdict(set)
    for row in rows:
        suggestions[row.offer_id].add(row.skill)
    assert all(
        len(skills) == 5 and skills <= counts.keys() for skills in suggestions.values()
    )
    if len(train_labels) >= 2000:
        top_skills = {skill for skill, _ in counts.most_common(5)}
        assert (
            sum(
                len(suggestions[n] & skills) - 2 * len(top_skills & skills)
                for n, skills in held_out.items()
            )
            >= 0
        )


def test_repost_probability_meets_minimum_auc(spark, folder):
    batch_days = {row["offer_id"]: row["batch_days"] for row in offers_in(folder)}
    rows = estimates.repost_likelihood(spark, folder).collect()
    new_offers = [
        (offer_id, days[0])
        for offer_id, days in batch_days.items()
        if days[0] >= date(2024, 3, 11)
    ]
    assert sorted(row[:2] for row in rows) == sorted(new_offers)
    assert all(0 <= row.repost_chance <= 1 for row in rows)
    if sum(days[0] <= date(2024, 2, 25) for days in batch_days.values()) >= 2000:
        scores = defaultdict(list)
        for offer_id, first_seen, score in sorted(
            rows, key=lambda row: row.repost_chance
        ):
            if first_seen < RECENT_DATE:
                scores[
                    any(
                        1 <= (batch_day - first_seen).days <= 14
                        for batch_day in batch_days[offer_id]
                    )
                ].append(score)
        positive_scores = scores[True]
        negative_scores = scores[False]
        ranks = [
            (bisect_left(negative_scores, score) + bisect_right(negative_scores, score))
            / 2
            for score in positive_scores
        ]
        assert mean(ranks) / len(negative_scores) >= 0.58


@pytest.mark.parametrize(
    ("query", "column", "value"),
    [
        (estimates.salary_estimate, "salario", "900.000 €"),
        (estimates.work_mode_estimate, "modalidad", "Híbrido"),
        (estimates.skill_suggestions, "requisitos", "Secret"),
    ],
    ids=["pay", "mode", "skills"],
)
def test_held_out_labels_do_not_leak_into_model(spark, tmp_path, query, column, value):
    train_labels = {
        "salario": "20.000 €",
        "modalidad": "Presencial",
        "requisitos": "A -B",
    }
    train_offers = [offer(f"cook {n}", day(0), **train_labels) for n in range(20)]

    def predict(name, **labels):
        recent_offers = [
            offer(f"cook of the {n}th", RECENT_DATE, **labels) for n in range(60)
        ]
        return query(
            spark,
            write_tables(
                tmp_path / name, scraped_offers=scraped(train_offers + recent_offers)
            ),
        )

    assert_same_rows(predict("told", **{column: value}), records(predict("untold")))


def test_volume_forecast_beats_mean_baseline(spark):
    folder = data_dir("sf0.01")
    actuals = Counter(
        (row["plataforma"], row["batch_date"]) for row in load(folder, "scraped_offers")
    )
    rows = estimates.volume_forecast(spark, folder).collect()
    assert (
        len({row[:2] for row in rows}) == len(rows) == 7 * len(load(folder, "boards"))
    )
    baseline_error = sum(
        abs(mean(actuals[row.plataforma, day(n)] for n in range(49)) - actuals[row[:2]])
        for row in rows
    )
    assert (
        sum(abs(row.expected_rows - actuals[row[:2]]) for row in rows)
        <= 0.75 * baseline_error
    )


def test_forecast_captures_weekly_seasonality_and_trend_and_ignores_future_rows(spark):
    history = [
        offer("a", day(n))
        for n in range(21)
        for _ in range((1 + n // 7) * (1 if n % 7 > 4 else 3))
    ]
    df = table(
        spark,
        SCRAPED_OFFERS,
        scraped(history + [offer("a", day(21), plataforma="Dos")] * 50),
    )
    forecast_df = volume.forecast_volume(
        df, table(spark, BOARDS, awkward.BOARDS[:2]), day(21)
    )
    expected = [("Uno", day(21 + n), 4.0 if n > 4 else 12.0) for n in range(7)]
    assert_same_rows(
        forecast_df, expected + [("Dos", day(21 + n), 0.0) for n in range(7)]
    )


def test_assigns_occupations_to_title_variants_and_blank_titles(spark):
    base_postings = [("Ayudante de cocina", "Fogones"), ("Ingeniero/a de datos", "SQL")]
    cases = {
        ("Vacante: AYUDANTE DE COCINA sénior ref. 12", None): (
            "Ayudante de cocina",
            "title",
        ),
        ("ingeniero/a de datos (H/M)", "Fogones"): ("Ingeniero/a de datos", "title"),
        (" ", "sql"): ("Ingeniero/a de datos", "likeness"),
        ("Astronauta", None): ("Sin Data", "none"),
    }
    postings = enumerate([*cases, *base_postings * 4])
    rows = scraped(
        offer(title, day(0), requisitos=skills, empresa=str(n))
        for n, (title, skills) in postings
    )
    assigned_df = occupations.assign_occupations(table(spark, SCRAPED_OFFERS, rows))
    actual = {
        row.oferta_empleo: (row.occupation, row.basis) for row in assigned_df.collect()
    }
    assert {case: actual[case[0]] for case in cases} == cases


def test_variant_more_frequent_than_base_title_does_not_split_occupation(spark):
    titles = ["Abogado/a"] * 3 + ["Abogado/a júnior"] * 5
    df = table(
        spark,
        SCRAPED_OFFERS,
        scraped(offer(title, day(0), empresa=str(n)) for n, title in enumerate(titles)),
    )
    assert {row.occupation for row in occupations.assign_occupations(df).collect()} == {
        "Abogado/a"
    }


def test_long_title_can_be_an_occupation_label(spark):
    name = "Técnico superior en prevención de riesgos laborales"
    titles = [name] * 5 + [
        f"Urgente: {name} (H/M)",
        name.replace("laborales", "químicos"),
    ]
    df = table(
        spark,
        SCRAPED_OFFERS,
        scraped(offer(title, day(0), empresa=str(n)) for n, title in enumerate(titles)),
    )
    assigned_df = occupations.assign_occupations(df).orderBy("offer_id")
    assert [(row.occupation, row.basis) for row in assigned_df.collect()] == [
        (name, "title")
    ] * 6 + [(name, "likeness")]


def test_salary_model_fits_unclipped_amounts_and_is_robust_to_outliers(spark, tmp_path):
    typical_salaries = {"intern": 400, "clerk": 20_000, "chief": 3_000_000}
    salaries = [
        (title, amount * (95 + n % 11) // 100)
        for title, amount in typical_salaries.items()
        for n in range(100)
    ]
    salaries += [("clerk", 0), ("clerk", 0), ("clerk", 0), ("intern", 999_999_999_999)]
    train_offers = [
        offer(title, day(0), salario=f"{amount} €", localidad=str(n))
        for n, (title, amount) in enumerate(salaries)
    ]
    df = table(
        spark,
        SCRAPED_OFFERS,
        scraped(
            [*(offer(title, RECENT_DATE) for title in typical_salaries), *train_offers]
        ),
    )
    predictions_df = pay.estimate_pay(df, RECENT_DATE, str(tmp_path / "model")).orderBy(
        "offer_id"
    )
    assert [row.estimated_eur for row in predictions_df.collect()] == pytest.approx(
        list(typical_salaries.values()), rel=0.05
    )


def test_occupations_have_low_cardinality_and_cover_every_offer(spark, folder):
    rows = estimates.occupation_groups(spark, folder).collect()
    assert sorted(row.offer_id for row in rows) == sorted(
        row["offer_id"] for row in offers_in(folder)
    )
    assert 1 < len({row.occupation for row in rows}) < 100
