"""Test that language profiles match their bundled trigram vectors and identify languages correctly."""

from collections import Counter

import numpy as np
import pytest

from offerflow.llm import language_id
from offerflow.llm.language_id import (
    bundle,
    count_trigrams,
    identify_languages,
    train_profiles,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records

ENGLISH = (
    "the weather is nice and the children are playing with their friends in the garden"
)
SPANISH = "el tiempo es bueno y los niños están jugando con sus amigos en el jardín"
LABELLED = [
    ("en", ENGLISH),
    ("es", SPANISH),
    ("ru", "погода хорошая"),
    (None, "zzz"),
    ("fr", None),
    ("de", "123"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return train_profiles(
        create_partitioned_df(spark, "lang string, text string", LABELLED)
    )


def test_counts_each_trigram_once_across_windows(monkeypatch):
    monkeypatch.setattr(language_id, "_WINDOW_CHARS", 7)
    texts = [ENGLISH, "", "A-b", SPANISH]
    counts = count_trigrams(texts)
    for column, text in enumerate(texts):
        words = [f" {word} " for word in text.lower().replace("-", " ").split()]
        expected = Counter(
            word[i : i + 3] for word in words for i in range(len(word) - 2)
        )
        expected_by_id = {
            (ord(a) << 42) + (ord(b) << 21) + ord(c): count
            for (a, b, c), count in expected.items()
        }
        assert counts[column][counts[column] > 0].to_dict() == expected_by_id


def test_binding_is_sensitive_to_character_order():
    forward, backward = bundle(count_trigrams(["stop", "pots"]), 4096)
    assert abs(forward @ backward) < 0.1 * (forward @ forward)


def test_prototypes_bundle_all_training_text_per_language(profiles):
    assert profiles.languages == ("en", "es", "ru")
    assert np.array_equal(
        profiles.prototypes[:2], bundle(count_trigrams([ENGLISH, SPANISH]), 2048)
    )


def test_classifies_full_text_and_handles_edge_cases(spark, profiles):
    mostly_spanish = f"{ENGLISH} " * 4000 + f"{SPANISH} " * 40_000
    texts = [
        "THE CHILDREN!",
        "los niños",
        "хорошая",
        mostly_spanish,
        None,
        "",
        "12 + 3 ́",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2]), "score"
    )
    predictions = records(identify_languages(docs_df, profiles))
    assert len(predictions) == 14 and preserves_conflicting_columns(predictions)
    assert {(row["text"], row["lang_pred"]) for row in predictions} == set(
        zip(texts, "en es ru es und und und".split())
    )
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0.2 < row["score"] <= 1
        for row in predictions
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = train_profiles(
        create_partitioned_df(spark, "lang string, text string", [])
    )
    assert_same_rows(
        identify_languages(documents(spark, [(1, "word")]), empty_profiles),
        [(1, "word", "und", 0.0)],
    )
    assert identify_languages(documents(spark, []), empty_profiles).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_profiles(
            create_partitioned_df(spark, "lang string, text string", LABELLED),
            max_languages=2,
        )
