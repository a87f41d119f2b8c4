"""Tests for the predefined corpus queries on the sample tables."""

import zlib
from collections import Counter

import duckdb
import pytest
import sentencepiece

from offerflow.llm import mixing, queries, queries_sql
from offerflow.llm.__main__ import main
from offerflow.llm.sentence_pieces import PieceModel
from tests.support import assert_matches_sql, data_dir, load, records


@pytest.fixture(scope="module")
def docs():
    return {row["doc_id"]: row for row in load(data_dir("sf0.01"), "documents")}


def pair_results_with_docs(spark, query, docs):
    rows = records(query(spark, data_dir("sf0.01")))
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    return [(row, docs[row["doc_id"]]) for row in rows]


@pytest.mark.parametrize(
    "name", ["exact_top_k", "embedding_near_dedup", "minhash_near_dedup"]
)
def test_query_matches_reference_sql(spark, name):
    input_dir = data_dir("sf0.01")
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
    assert_matches_sql(
        getattr(queries, name)(spark, input_dir),
        connection,
        getattr(queries_sql, name.upper()),
    )


def test_language_id_accuracy_on_held_out_documents(spark, docs):
    pairs = pair_results_with_docs(spark, queries.language_id, docs)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row, _ in pairs
    )
    correct = [row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]]
    assert sum(correct) >= 0.98 * len(correct)


def test_token_ids_match_sentencepiece(spark, docs):
    reference_processor = sentencepiece.SentencePieceProcessor(
        model_proto=PieceModel.load().serialized
    )
    for row, doc in pair_results_with_docs(spark, queries.sentence_piece_tokens, docs):
        assert row["round_trip"] and row["token_ids"] == reference_processor.encode(
            doc["text"]
        )


def test_source_mix_meets_targets_within_tolerance(spark, docs):
    sampled_words, targets = Counter(), {}
    for row, doc in pair_results_with_docs(spark, queries.source_mix, docs):
        assert (
            row["size"] == len(doc["text"].encode().split())
            and row["taken"] <= 3 * row["size"]
        )
        sampled_words[doc["source"]] += row["taken"]
        targets[doc["source"]] = row["target"]
    assert dict(sampled_words) == pytest.approx(targets, rel=0.02)
    assert (
        targets["src0"]
        == pytest.approx(2.5 * targets["src1"])
        == pytest.approx(5 * targets["src10"])
    )


def test_audited_mix_contains_full_texts(spark, docs, monkeypatch):
    sampled_rows = []
    original_audit_mix = mixing.audit_mix

    def audit_mix_spy(sources, targets, mixed):
        sampled_rows.extend(records(mixed))
        return original_audit_mix(sources, targets, mixed)

    monkeypatch.setattr(mixing, "audit_mix", audit_mix_spy)
    sampled_words = sum(
        row["taken"]
        for row, _ in pair_results_with_docs(spark, queries.source_mix, docs)
    )
    assert sampled_rows and all(
        row.get("text") == docs[row["doc_id"]]["text"] for row in sampled_rows
    )
    assert sampled_words == sum(
        len(row["text"].encode().split()) for row in sampled_rows
    )


def test_shards_contain_each_document_exactly_once(spark, docs):
    pairs = pair_results_with_docs(spark, queries.hilbert_shards, docs)
    for row, doc in pairs:
        assert (row["size"], row["text_crc32"]) == (
            len(doc["text"].encode()) + 1,
            zlib.crc32(doc["text"].encode()),
        )
    assert {(row["shard"], row["slot"]) for row, _ in pairs} == {
        divmod(n, len(docs) // 8) for n in range(len(docs))
    }


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.line_dedup])
def test_dedup_empties_later_duplicates_and_retains_most_text(spark, docs, query):
    first_id_by_text = {
        doc["text"]: doc_id for doc_id, doc in sorted(docs.items(), reverse=True)
    }
    pairs = pair_results_with_docs(spark, query, docs)
    duplicates = [
        row
        for row, doc in pairs
        if first_id_by_text[doc["text"]] != row["doc_id"]
        and len(doc["text"].split()) >= 50
    ]
    assert len(duplicates) > 50 and sum(
        row["text"] == "" for row in duplicates
    ) >= 0.95 * len(duplicates)
    assert sum(len(row["text"]) for row, _ in pairs) > 0.8 * sum(
        len(doc["text"]) for doc in docs.values()
    )


def test_cli_writes_query_result(spark, tmp_path):
    main(
        [
            "chat_sequences",
            "--data",
            data_dir("sf0.001"),
            "--out",
            str(tmp_path / "chats.parquet"),
        ],
        spark,
    )
    conversation_ids = {
        row["conv_id"] for row in load(data_dir("sf0.001"), "conversations")
    }
    assert sorted(row["conv_id"] for row in load(str(tmp_path), "chats")) == sorted(
        conversation_ids
    )
