"""Tests that substring deduplication removes duplicate passages at any offset and preserves all other text."""

import random
import time

from offerflow.llm.substring_dedup import SegmentationConfig, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, get_shuffle_file_sizes


def run_substring_dedup(spark, texts, units=SegmentationConfig()):
    rows = {
        row["doc_id"]: row
        for row in records(
            remove_repeated_passages(documents(spark, texts.items()), units)
        )
    }
    for doc_id, row in rows.items():
        remaining = texts[doc_id]
        for span in reversed(row["removed"]):
            remaining = remaining[: span["start"]] + remaining[span["end"] :]
        assert row["text"] == remaining and row["removed_chars"] == len(
            texts[doc_id] or ""
        ) - len(remaining or "")
    return {doc_id: row["text"] for doc_id, row in rows.items()}


def test_keeps_first_occurrence_of_normalized_line(spark):
    line = f"Café {generate_text('line', 40)}"
    short_line = generate_text("short", 31)
    line_variant = "  " + line.upper().replace("É", "É").replace(" ", " \t") + "\r"
    texts = {
        9: f"😀 intro\n{line_variant}\nend",
        2: f"{short_line}\nx\n{line}",
        5: f"{line}\n{short_line}",
        7: f"top\n{line}",
    }
    assert run_substring_dedup(spark, texts) == {
        2: texts[2],
        5: "",
        7: "top",
        9: "😀 intro\r\nend",
    }


def test_supports_paragraph_segmentation(spark):
    paragraph = "one two\nthree four"
    texts = {1: f"a\n\n{paragraph}\n\nb", 2: f"c\n\n{paragraph}\n\nd"}
    assert run_substring_dedup(spark, texts, SegmentationConfig("\n\n", 4, 1000)) == {
        1: texts[1],
        2: "c\n\nd",
    }


def test_removes_only_duplicate_passages_at_any_offset(spark):
    rng = random.Random(2)
    passages = [generate_text(f"passage {n}", 50 + 7 * n).split() for n in range(6)]
    passage_by_doc = {
        doc_id: rng.choice(passages) for doc_id in rng.sample(range(1000), 150)
    }

    def make_context_words(doc_id):
        return [f"{doc_id}-{side}-{n}" for side in "ab" for n in range(doc_id % 60)]

    def make_document(doc_id):
        words = make_context_words(doc_id)
        words[len(words) // 2 : len(words) // 2] = passage_by_doc[doc_id]
        return "".join(word + rng.choice("      \n") for word in words)

    texts = {doc_id: make_document(doc_id) for doc_id in passage_by_doc}
    first_doc_ids = {
        min(doc_id for doc_id in passage_by_doc if passage_by_doc[doc_id] is passage)
        for passage in passages
    }
    for doc_id, text in run_substring_dedup(spark, texts).items():
        words = text.split()
        assert [word for word in words if "-" in word] == make_context_words(doc_id)
        if doc_id in first_doc_ids:
            assert text == texts[doc_id]
        else:
            assert words == make_context_words(doc_id)


def test_removes_short_duplicate_lines_and_documents(spark):
    line = generate_text("line", 8)
    phrase = generate_text("phrase", 7)
    texts = {
        1: f"a\n{line}\nb\n{phrase}",
        2: f"c\n{line}\nd\n{phrase}",
        3: "one\ntwo",
        4: "one\ntwo",
    }
    assert run_substring_dedup(spark, texts) == {**texts, 2: f"c\nd\n{phrase}", 4: ""}


def test_removes_entire_duplicate_when_its_middle_occurs_in_an_earlier_document(spark):
    passage = generate_text("passage", 120)
    texts = {
        1: " ".join(passage.split()[3:-3]),
        2: f"a {passage} b",
        3: f"c {passage} d",
    }
    boundary_words = " ".join(passage.split()[:3] + passage.split()[-3:])
    assert run_substring_dedup(spark, texts) == {
        1: texts[1],
        2: f"a {boundary_words} b",
        3: "c d",
    }


def test_handles_edge_case_texts_and_duplicates_within_a_document(spark):
    line = generate_text("own", 40)
    long_text = generate_text("long", 150_000)
    texts = {
        1: None,
        2: "",
        3: "\n\n",
        4: f"{line}\nmiddle\n{line}",
        5: "ha " * 500,
        6: long_text,
        7: long_text,
    }
    result = run_substring_dedup(spark, texts)
    assert result == {**texts, 4: f"{line}\nmiddle", 5: "ha " * 32, 7: ""}


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    text = generate_text("text", 60)
    other_text = generate_text("other", 60)
    rows = [
        (4, text),
        (4, text),
        (None, text),
        (6, text),
        (6, text),
        (None, other_text),
    ]
    result = records(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, rows), "removed")
        )
    )
    assert preserves_conflicting_columns(result)
    expected = [(0, ""), (0, other_text), (4, text), (4, text), (6, ""), (6, "")]
    assert sorted((row["doc_id"] or 0, row["text"]) for row in result) == expected


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, {}) == {}


def test_materializes_matches_and_frees_shuffle_files_before_removing_spans(
    spark, capsys
):
    passage = generate_text("passage", 120)
    existing_files = get_shuffle_file_sizes(spark)
    result_df = remove_repeated_passages(
        documents(spark, [(1, f"a {passage} b"), (2, f"c {passage} d {passage} e")])
    )
    deadline = time.monotonic() + 10
    while (
        get_shuffle_file_sizes(spark, but=existing_files)
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert not get_shuffle_file_sizes(spark, but=existing_files)
    result_df.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert sorted(row["text"] for row in records(result_df)) == [
        f"a {passage} b",
        "c d e",
    ]
