"""Test grouping, clustering, ranking and similarity against brute-force pairwise implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerflow.analytics import matching
from offerflow.analytics.catalogue import _get_active_offers, write_catalogue
from offerflow.operators.graphs import connected_components, page_rank
from offerflow.operators.ranking import describe_groups, add_row_number
from offerflow.plans import market
from offerflow.schema import SCRAPED_OFFERS
from offerflow.sources.tables import Tables
from tests import brute_force
from tests.brute_force import is_missing, jaccard, words
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    day,
    load,
    offer,
    records,
    scraped,
    get_shuffle_file_sizes,
    table,
)


def compute_expected_employer_groups(rows):
    counts = Counter(row["empresa"] for row in rows if not is_missing(row["empresa"]))
    normalized_names = {}
    for name in counts:
        normalized = " ".join(words(name))
        normalized_names[name] = min(
            (
                normalized.removesuffix(suffix)
                for suffix in (" s l", " s a", " sl", " sa", " png")
            ),
            key=len,
        )

    def is_match(left, right):
        shorter, longer = sorted(
            [normalized_names[left], normalized_names[right]], key=len
        )
        if len(shorter) < 8 or len(longer) > len(shorter) + 1:
            return shorter == longer != ""
        prefix_len = len(commonprefix([shorter, longer]))
        return (
            shorter[prefix_len + (len(shorter) == len(longer)) :]
            == longer[prefix_len + 1 :]
        )

    for group in brute_force.find_connected_components(counts, is_match):
        canonical_name = min(group, key=lambda name: (-counts[name], name))
        yield from [(name, canonical_name, len(group)) for name in group]


def test_employer_groups_match_brute_force(spark, folder):
    assert_same_rows(
        market.employer_groups(spark, folder),
        compute_expected_employer_groups(load(folder, "scraped_offers")),
    )


def test_long_chain_of_typos_forms_one_employer_cluster(spark):
    rows = scraped(offer("a", day(0), empresa="a" * length) for length in range(6, 200))
    sizes = Counter(
        row["spellings"]
        for row in records(
            matching.cluster_employer_names(table(spark, SCRAPED_OFFERS, rows))
        )
    )
    assert sizes == {1: 2, 192: 192}


def compute_expected_clusters(rows):
    blocks = defaultdict(dict)
    for row in brute_force.offers(rows):
        employer = () if is_missing(row["empresa"]) else tuple(words(row["empresa"]))
        blocking_key = (
            (employer, tuple(words(row["provincia"]))) if employer else row["offer_id"]
        )
        blocks[blocking_key][row["offer_id"]] = frozenset(words(row["oferta_empleo"]))
    for titles in blocks.values():
        edges = [
            (a, b)
            for a, b in combinations(titles, 2)
            if jaccard(titles[a], titles[b]) >= 0.75
        ]
        for cluster in brute_force.groups(titles, edges):
            yield from [(offer_id, min(cluster), len(cluster)) for offer_id in cluster]


def test_vacancy_clusters_match_brute_force(spark, folder):
    assert_same_rows(
        market.vacancy_clusters(spark, folder),
        compute_expected_clusters(load(folder, "scraped_offers")),
    )


def generate_similar_word_sets(count, seed):
    """Generate sets of 1 to about 30 words, most of them near-duplicates of an earlier set."""
    rng = Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    word_sets = [rng.sample(vocabulary, size) for size in range(1, 28)]
    while len(word_sets) < count:
        parent = rng.choice(word_sets)
        retained_words = rng.sample(
            parent, len(parent) - rng.randint(0, len(parent) // 4)
        )
        word_sets.append(
            sorted(
                {
                    *retained_words,
                    *rng.sample(vocabulary, rng.randint(0, 1 + len(parent) // 4)),
                }
            )
        )
    return word_sets


@pytest.mark.parametrize("short_title_words", [0, 7, 15])
def test_clusters_are_independent_of_short_title_threshold(spark, short_title_words):
    rows = scraped(
        offer(" ".join(title), day(0), empresa=f"e{n % 2}")
        for n, title in enumerate(generate_similar_word_sets(700, 1))
    )
    clusters_df = matching.cluster_vacancies(
        table(spark, SCRAPED_OFFERS, rows), short_title_words
    )
    assert_same_rows(clusters_df, compute_expected_clusters(rows))


def test_clustering_does_not_shuffle_title_subsets(spark):
    rng = Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = scraped(
        offer(" ".join(rng.sample(vocabulary, 11)), day(0), empresa=str(n % 50))
        for n in range(2000)
    )

    def run_clustering():
        assert len(
            matching.cluster_vacancies(table(spark, SCRAPED_OFFERS, rows)).collect()
        ) == len(rows)

    assert 0 < measure_shuffle_bytes(spark, run_clustering) < 1000 * len(rows)


def assert_best_matches(result_df, rows):
    offers = {
        row["offer_id"]: (row["empresa"], skills)
        for row in brute_force.offers(rows)
        if len(skills := brute_force.skills(row["requisitos"])) >= 3
    }
    matches = defaultdict(dict)
    for offer_id, similar_id, similarity in result_df.collect():
        assert similar_id not in matches[offer_id]
        matches[offer_id][similar_id] = similarity
    assert matches and set(matches) <= set(offers)
    for offer_id, (employer, skills) in offers.items():
        similarities = {
            other_id: jaccard(skills, entry[1])
            for other_id, entry in offers.items()
            if entry[0] != employer
        }
        assert matches[offer_id].items() <= similarities.items()
        assert (
            sorted(matches[offer_id].values())
            == sorted(value for value in similarities.values() if value >= 0.5)[-5:]
        )


def test_similar_offers_match_brute_force_top_k(spark, folder):
    assert_best_matches(
        market.similar_offers(spark, folder), load(folder, "scraped_offers")
    )


def test_catalogue_merges_latest_values_from_active_offers(
    spark, awkward_dir, tmp_path
):
    def make_offer(title, offset, **overrides):
        return offer(
            title,
            None if offset is None else day(offset),
            **{"empresa": "Acme", **overrides},
        )

    rows = scraped(
        [
            make_offer("cook", -22, modalidad="Presencial", requisitos="Expired"),
            make_offer(
                "Cook",
                -21,
                tipo_contrato="Temporal",
                salario="1.000 € mes",
                requisitos="B -a",
            ),
            make_offer(
                "COOK", -3, tipo_jornada="Parcial", empresa="ACME", requisitos="C -A"
            ),
            make_offer("cook!", -3, tipo_jornada="Completa", tipo_contrato=""),
            make_offer("cook?", None, modalidad="Híbrido"),
            make_offer("lapsed", -22),
        ]
    )
    provinces = Tables(spark, awkward_dir).lookup("provinces")
    for input_rows in (rows[:2], rows):
        catalogue_df = write_catalogue(
            table(spark, SCRAPED_OFFERS, input_rows), provinces, day(0), str(tmp_path)
        )
    expected_row = (
        1,
        "cook!",
        "Acme",
        None,
        None,
        "Temporal",
        "Completa",
        12_000.0,
        ["a", "b", "c"],
        day(-3),
    )
    assert_same_rows(catalogue_df, [expected_row])


def test_catalogue_does_not_shuffle_text_of_expired_offers(spark):
    rng = Random(5)
    existing_files = get_shuffle_file_sizes(spark)
    expired_offers = [
        offer("lapsed", day(-22), requisitos=rng.randbytes(500).hex())
        for _ in range(1000)
    ]
    rows = scraped([offer("cook", day(-30)), offer("cook", day(0)), *expired_offers])
    active_df = _get_active_offers(table(spark, SCRAPED_OFFERS, rows), day(0))
    assert [
        (row.offer_id, row.newest.row_id, row.oferta_empleo)
        for row in active_df.collect()
    ] == [(1, 2, "cook")]
    assert (
        0
        < sum(get_shuffle_file_sizes(spark, but=existing_files).values())
        < 200 * len(rows)
    )


@pytest.mark.parametrize("edges_per_task", [150, 1_000_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = Random(4)
    edges = [
        *pairwise(range(-400, 0)),
        *[(2**63 - 1, node) for node in range(300)],
        (7_000, 7_000),
    ]
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(300)
    ]
    rng.shuffle(edges)
    components = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges, "source long, target long"), edges_per_task
    ).collect():
        components[row.component].add(row.node)
    assert all(component in nodes for component, nodes in components.items())
    assert set(map(frozenset, components.values())) == brute_force.groups(
        {node for edge in edges for node in edge}, edges
    )


def compute_expected_page_rank(weights):
    nodes = sorted({node for pair in weights for node in pair})
    index = {node: i for i, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        matrix[index[source], index[target]] = matrix[index[target], index[source]] = (
            weight
        )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return list(zip(nodes, (matrix > 0).sum(0).tolist(), scores.tolist()))


def test_skill_rank_matches_closed_form_page_rank(spark, folder):
    skill_sets = [
        brute_force.skills(row["requisitos"])
        for row in brute_force.offers(load(folder, "scraped_offers"))
    ]
    weights = Counter(pair for skills in skill_sets for pair in permutations(skills, 2))
    assert_same_rows(
        market.skill_rank(spark, folder), compute_expected_page_rank(weights)
    )


def test_page_rank_with_partitioned_hubs_converges_or_raises(spark):
    rng = Random(6)
    weights = {
        pair: rng.randint(1, 9)
        for pair in rng.sample(list(combinations("abcdefghijklmnop", 2)), 60)
    }
    edges_df = spark.createDataFrame(
        [(*pair, weight) for pair, weight in weights.items()],
        ["source", "target", "weight"],
    )
    scores = {
        row.node: row.score for row in page_rank(edges_df, edges_per_task=6).collect()
    }
    assert (
        sum(
            abs(scores[node] - score)
            for node, _, score in compute_expected_page_rank(weights)
        )
        < 1e-11
    )
    with pytest.raises(ArithmeticError, match="in 2 steps"):
        page_rank(edges_df, max_steps=2)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_are_consecutive_across_partitions(spark, many_slices):
    numbered_df = add_row_number(
        spark.range(5000).repartition(3), [F.desc("id")], "place"
    )
    assert_same_rows(numbered_df, [(value, 5000 - value) for value in range(5000)])


def test_quantiles_are_exact_across_partitions(spark, many_slices):
    rng = Random(8)
    values_by_group = {
        None: [rng.random() for _ in range(900)],
        "ties": [5.0] * 400 + [1.0, 9.0],
        "one": [2.0],
        "two": [1.0, 2.0],
    }
    quantiles = {"low": 0.0, "middle": 0.37, "top": 1.0}
    rows = [
        (group, value)
        for group, values in values_by_group.items()
        for value in [*values, None]
    ] + [("none", None)]
    stats_df = describe_groups(
        spark.createDataFrame(rows, "g string, v double"), "g", "v", quantiles
    )
    expected = [
        (
            group,
            len(values) + 1,
            len(values),
            sum(values) / len(values),
            *np.quantile(values, [*quantiles.values()]).tolist(),
        )
        for group, values in values_by_group.items()
    ]
    assert_same_rows(stats_df, [*expected, ("none", 1, 0, None, None, None, None)])
