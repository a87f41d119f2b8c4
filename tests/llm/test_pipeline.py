"""Tests that each corpus pipeline stage takes effect, retains clean documents and handles edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import data_dir, load, records

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RESULT_COLUMNS = ["score", "lang_pred", "removed", "shard", "epoch", "others"]


def test_each_stage_handles_edge_case_rows(spark):
    shared_line = generate_text("footer", 12)
    texts = {
        1: f"{generate_text(1, 200)}\n{shared_line}",
        2: f"{generate_text(2, 200)}\n{shared_line}",
        3: f"{generate_text(1, 200)}\n{shared_line}",
        4: f"{generate_text(2, 200)} reworded",
        5: None,
        6: "",
        7: "12345",
        8: "совсем другой язык",
        9: generate_text(9, 30_000),
        None: generate_text(None, 50),
    }
    rows = [
        (doc_id, text, None if doc_id in (2, 8) else "xx", None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, SCHEMA, [*rows, rows[0]]), *RESULT_COLUMNS
    )
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 9, None],
        [1, 1, 2, 4, 9, None],
        [1, 2, 9, None],
        [1, 2, 9, None],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        result_df = stage(spark, docs_df, "unused")
        actual = records(result_df)
        assert result_df.dtypes == docs_df.dtypes and Counter(
            row["doc_id"] for row in actual
        ) == Counter(expected_ids)
        assert preserves_conflicting_columns(actual) and all(
            row[name] == name for row in actual for name in RESULT_COLUMNS
        )
        docs_df = spark.createDataFrame(result_df.toArrow())

    (second_doc,) = [row for row in actual if row["doc_id"] == 2]
    assert (second_doc["text"], second_doc["lang"], second_doc["n_chars"]) == (
        generate_text(2, 200),
        "xx",
        len(generate_text(2, 200)),
    )
    assert [
        row["round_trip"]
        for row in records(corpus_pipeline.tokenize(spark, docs_df, "unused"))
    ] == [True] * 4


def test_language_filter_drops_only_texts_without_letters_when_unlabeled(spark):
    docs_df = create_partitioned_df(
        spark, SCHEMA, [(1, "word", None, None, 4), (2, "42", None, None, 2)]
    )
    assert [
        row["doc_id"]
        for row in records(
            corpus_pipeline.keep_known_languages(spark, docs_df, "unused")
        )
    ] == [1]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, name, stage):
    assert (
        stage(spark, create_partitioned_df(spark, SCHEMA, []), "unused").collect() == []
    )


def test_pipeline_deduplicates_and_tokenizes_sample_corpus(spark):
    texts = {
        row["doc_id"]: row["text"] for row in load(data_dir("sf0.001"), "documents")
    }
    rows = records(corpus_pipeline.run(spark, data_dir("sf0.001")))
    sample_counts = Counter(row["doc_id"] for row in rows)
    assert len(sample_counts) > len(texts) / 2 and max(sample_counts.values()) <= 3
    assert len({texts[doc_id] for doc_id in sample_counts}) == len(sample_counts)
    assert all(row["round_trip"] and row["token_ids"] for row in rows)
