"""Tests that token IDs match the SentencePiece library and decode back to the input text."""

import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from offerflow.llm.sentence_pieces import Decoder, Encoder, PieceModel, decode, encode
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records

MODEL = PieceModel.load()
ENCODER, DECODER = Encoder(MODEL), Decoder(MODEL)
REFERENCE_PROCESSOR = sentencepiece.SentencePieceProcessor(model_proto=MODEL.serialized)

FRAGMENTS = [
    *"aen .-=\n\r\t▁ñ😀梦\x00",
    "  ",
    "the",
    "tion",
    "inter",
    "</s>",
    "<unk>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
    min_size=1,
)


def build_unigram_model(folder, piece_scores):
    """A unigram model without byte pieces. Its pieces and scores are made up for the test."""
    model = model_format.ModelProto()
    model.pieces.add(piece="<unk>", type=model_format.ModelProto.SentencePiece.UNKNOWN)
    for piece, score in piece_scores.items():
        model.pieces.add(piece=piece, score=score)
    (folder / "unigram.model").write_bytes(model.SerializeToString())
    return str(folder / "unigram.model")


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_bpe_encoding_and_decoding_match_sentencepiece(texts):
    token_ids = ENCODER.encode(pa.array(texts))
    assert token_ids.to_pylist() == REFERENCE_PROCESSOR.encode(texts)
    assert DECODER.decode(token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_unigram_encoding_matches_sentencepiece(tmp_path):
    rng = random.Random(7)
    pieces = [
        *"▁abc",
        *(
            rng.choice(["▁", ""]) + "".join(rng.sample("abc", rng.randint(1, 3)))
            for _ in range(30)
        ),
    ]
    path = build_unigram_model(
        tmp_path, {piece: -rng.randint(256, 2560) / 256 for piece in pieces}
    )
    texts = [
        "".join(rng.choices("aabbcc  xy", k=rng.randint(0, 30))) for _ in range(500)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert (
        Encoder(PieceModel.load(path)).encode(pa.array(texts)).to_pylist() == expected
    )


def test_rejects_model_with_pieces_spanning_words(tmp_path):
    with pytest.raises(ValueError, match="across words"):
        PieceModel.load(build_unigram_model(tmp_path, {"of▁the": -1.0}))


def test_edge_case_rows_round_trip(spark):
    rows = [(1, None), (2, ""), (None, " two  spaces "), (3, "same"), (3, "same")]
    rows += [(4, generate_text(1, 50_000)), (5, "ab" * 99_999)]
    encoded_df = encode(
        with_conflicting_columns(documents(spark, rows), "token_ids"),
        MODEL,
        verify=True,
    )
    actual = records(encoded_df)
    assert preserves_conflicting_columns(actual) and all(
        row["round_trip"] for row in actual
    )
    assert all(
        row["token_ids"]
        == (None if row["text"] is None else REFERENCE_PROCESSOR.encode(row["text"]))
        for row in actual
    )
    assert_same_rows(
        decode(encoded_df.select("doc_id", "token_ids"), MODEL).drop("token_ids"), rows
    )


def test_verify_flags_failed_round_trip(spark):
    assert not encode(documents(spark, [(1, "a▁b")]), MODEL, verify=True).first()[
        "round_trip"
    ]


def test_decode_handles_special_and_invalid_token_ids(spark):
    lead_byte_id = MODEL.byte_ids[0xC3]
    tokens_df = create_partitioned_df(
        spark,
        "token_ids array<int>",
        [
            [[1, *REFERENCE_PROCESSOR.encode("hi"), 2]],
            [[-1, None, 10**6]],
            [[lead_byte_id]],
        ],
    )
    assert_same_rows(
        decode(tokens_df, MODEL).select("text"), [["hi"], ["⁇  ⁇  ⁇ "], ["�"]]
    )


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(documents(spark, []), MODEL), MODEL).collect() == []
