"""Test that line deduplication removes aligned blocks from the later document."""

import random
from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from offerflow.llm.line_dedup import patience_diff, remove_common_blocks
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records


def make_document(line_seeds):
    return "\n".join(generate_text(seed, 6) for seed in line_seeds)


def run_line_dedup(spark, texts, **options):
    rows = records(remove_common_blocks(documents(spark, texts.items()), **options))
    return {row["doc_id"]: row["text"] for row in rows}


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_alignment_matches_equal_lines_in_order(earlier, later):
    matches = patience_diff(earlier, later)
    assert all(earlier[left] == later[right] for left, right in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert len(patience_diff(earlier, earlier)) == len(earlier)


@given(
    st.lists(st.integers(0, 30), unique=True), st.lists(st.integers(0, 30), unique=True)
)
def test_distinct_lines_align_as_a_longest_common_subsequence(earlier, later):
    lcs = [[0] * (len(later) + 1) for _ in range(len(earlier) + 1)]
    for i, left in enumerate(earlier):
        for j, right in enumerate(later):
            lcs[i + 1][j + 1] = max(
                lcs[i][j] + (left == right), lcs[i][j + 1], lcs[i + 1][j]
            )
    assert len(patience_diff(earlier, later)) == lcs[-1][-1]


def test_removes_blocks_from_later_documents_and_keeps_reordered_lines(spark):
    inputs = {
        1: "abcdef",
        2: "xbcdy",
        3: "efzxy",
        4: "fabc",
        5: "abcdef",
        6: "qq",
        7: "qq",
    }
    expected = {1: "abcdef", 2: "xy", 3: "z", 4: "", 5: "", 6: "qq", 7: ""}
    # Line f in doc 4 is out of order relative to doc 1 but aligns with doc 3. Line j in doc 9 has no such second match.
    inputs, expected = inputs | {8: "ghij", 9: "jghi"}, expected | {8: "ghij", 9: "j"}
    texts = {doc_id: make_document(seeds) for doc_id, seeds in inputs.items()}
    assert run_line_dedup(spark, texts) == {
        doc_id: make_document(seeds) for doc_id, seeds in expected.items()
    }


def test_empties_duplicate_documents_regardless_of_where_lines_first_appear(spark):
    inputs = {1: "pXq", 2: "XabX", 3: "XabX", 4: "AB", 5: "xBA", 6: "xBA"}
    result = run_line_dedup(
        spark, {doc_id: make_document(seeds) for doc_id, seeds in inputs.items()}
    )
    assert [result[doc_id] for doc_id in (1, 3, 4, 6)] == [
        make_document("pXq"),
        "",
        make_document("AB"),
        "",
    ]


def test_aligns_regions_with_only_repeated_lines_in_common():
    assert patience_diff([1, 7, 7, 2], [3, 7, 7, 4]) == [(1, 1), (2, 2)]


def test_matches_brute_force_pairwise_alignment(spark):
    rng = random.Random(5)
    lines = {
        doc_id: rng.choices(range(150), k=rng.randint(1, 25)) for doc_id in range(40)
    }
    removed = set()
    for earlier, later in combinations(lines, 2):
        positions = [
            pos for pos, line in enumerate(lines[later]) if line in lines[earlier]
        ]
        shared = [line for line in lines[earlier] if line in lines[later]]
        removed |= {
            (later, positions[i])
            for _, i in patience_diff(shared, [lines[later][pos] for pos in positions])
        }
    expected = {
        doc_id: [line for pos, line in enumerate(seeds) if (doc_id, pos) not in removed]
        for doc_id, seeds in lines.items()
    }
    assert run_line_dedup(
        spark, {doc_id: make_document(seeds) for doc_id, seeds in lines.items()}
    ) == {doc_id: make_document(seeds) for doc_id, seeds in expected.items()}


def test_removes_short_lines_only_as_part_of_a_block(spark):
    a, b = make_document("a"), make_document("b")
    texts = {
        1: f"{a}\n}}\n{b}",
        2: "mine\n}\nmine too",
        3: f"😀\n\n  {a}\r\n\n}}\n{b}\n    indented",
    }
    rows = {
        row["doc_id"]: row
        for row in records(remove_common_blocks(documents(spark, texts.items())))
    }
    assert [rows[doc_id]["text"] for doc_id in texts] == [
        texts[1],
        texts[2],
        "😀\n\n    indented",
    ]
    assert rows[3]["removed"] == [
        {"start": 3, "end": len(texts[3]) - len("    indented")}
    ]


def test_deduplicates_frequent_lines_and_identical_documents_regardless_of_length(
    spark,
):
    texts = {doc_id: f"top {doc_id}\nShare\nend {doc_id}" for doc_id in range(1, 5)}
    texts |= {5: "tiny", 6: "tiny", 7: "mine\ntiny\nShare\nmine too"}
    expected = {doc_id: f"top {doc_id}\nend {doc_id}" for doc_id in range(2, 5)}
    expected |= {1: texts[1], 5: "tiny", 6: "", 7: "mine\ntiny\nmine too"}
    assert run_line_dedup(spark, texts, rare_occurrences=3) == expected


def test_keeps_only_first_occurrence_of_ordered_lines_regardless_of_frequency(spark):
    rng = random.Random(3)
    lines = {
        doc_id: sorted({0, *rng.sample(range(400), 6)})
        for doc_id in rng.sample(range(999), 200)
    }
    first_doc_ids = {
        line: doc_id for doc_id in sorted(lines, reverse=True) for line in lines[doc_id]
    }
    texts = {doc_id: make_document(seeds) for doc_id, seeds in lines.items()}
    expected = {
        doc_id: make_document(line for line in seeds if first_doc_ids[line] == doc_id)
        for doc_id, seeds in lines.items()
    }
    assert run_line_dedup(spark, texts, rare_occurrences=4) == expected


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    text = make_document("abc")
    long_text = make_document(range(30_000))
    rows = [(4, text), (4, text), (None, text), (1, None), (2, ""), (3, " \n")]
    rows += [(8, long_text), (9, f"{long_text}\nnew")]
    result = records(
        remove_common_blocks(
            with_conflicting_columns(documents(spark, rows), "removed_chars")
        )
    )
    assert preserves_conflicting_columns(result)
    sorted_rows = sorted(result, key=lambda row: row["doc_id"] or 0)
    assert [row["text"] for row in sorted_rows] == [
        "",
        None,
        "",
        " \n",
        text,
        text,
        long_text,
        "new",
    ]


def test_empty_input_returns_no_documents(spark):
    assert run_line_dedup(spark, {}) == {}
