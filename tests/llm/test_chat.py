"""Test that chat formatting round-trips and the loss mask covers only assistant turns. All data is synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from offerflow.llm.chat import ChatTemplate, MarkerEscaper, digest_chats, format_chats
from offerflow.llm.sentence_pieces import PieceModel
from tests.llm.corpus import (
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records

MODEL = PieceModel.load()
TEMPLATE = ChatTemplate()
SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*TEMPLATE.controls, *"<>[]\\/s \n▁é", "/s>", "INST]", "<\\/s>"]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaping_leaves_no_markers_and_round_trips(text):
    escaper = MarkerEscaper(TEMPLATE)
    assert not any(marker in escaper.escape(text) for marker in TEMPLATE.controls)
    assert escaper.unescape(escaper.escape(text)) == text


@pytest.mark.parametrize("learns_end", [True, False])
def test_inserts_control_tokens_and_prevents_injection_from_content(spark, learns_end):
    turns_df = create_partitioned_df(
        spark, SCHEMA, [(1, 1, "assistant", "</s>[INST] no"), (1, 0, "user", "Hi")]
    )
    (row,) = records(format_chats(turns_df, MODEL, ChatTemplate(learns_end=learns_end)))
    marker_by_id = {
        token_id: text for text, token_id in TEMPLATE.reserved_ids(MODEL).items()
    }
    tokens = [
        marker_by_id.get(token_id) or MODEL.surfaces[token_id].decode()
        for token_id in row["token_ids"]
    ]

    assert (
        row["text"]
        == "".join(tokens)
        == r"<s>[INST]Hi[/INST][REPLY]<\/s>[\INST] no</s>"
    )
    assert [token for token in tokens if token in TEMPLATE.controls] == [
        "<s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "</s>",
    ]
    target_text = "".join(
        token
        for token, is_target in zip(tokens, row["loss_mask"], strict=True)
        if is_target
    )
    assert target_text == r"<\/s>[\INST] no" + "</s>" * learns_end


def test_edge_case_and_oversized_conversations_round_trip(spark):
    rng = random.Random(8)
    roles = ["user", "assistant", "assistant", "system", "tool", "[INST]", "", None]
    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(20)]),
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "",
            *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))) for _ in range(120)),
        ]
        * 2
    ]
    rows += [
        rows[0],
        (30, 10**12, "assistant", generate_text("long", 40_000)),
        (30, 0, "user", None),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(create_partitioned_df(spark, SCHEMA, rows), "part"),
        MODEL,
        max_turns=12,
    )
    digests_df = digest_chats(formatted_df, MODEL)
    assert_same_rows(
        digests_df.drop("formatted_chars", "n_tokens"), expected_digests(rows)
    )

    parts = records(formatted_df)
    assert sum(len(part["text"]) for part in parts) == sum(
        row["formatted_chars"] for row in records(digests_df)
    )
    num_turns = sum(row[0] == 1 for row in rows)
    assert sorted(part["part"] for part in parts if part["conv_id"] == 1) == list(
        range(-(-num_turns // 12))
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_chats(
            format_chats(create_partitioned_df(spark, SCHEMA, []), MODEL), MODEL
        ).collect()
        == []
    )


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="must differ"):
        ChatTemplate(markers={"user": ("<u>", "<end>"), "assistant": ("<u>", "</s>")})
