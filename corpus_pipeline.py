"""Corpus pipeline: language identification, line and near-duplicate removal, source mixing and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All
stages except the last return exactly the columns of ``docs``, including any extra ones. Texts are never
truncated, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.llm import mixing, sentence_pieces
from offerflow.llm.language_id import UNDETERMINED, identify_languages, train_profiles
from offerflow.llm.line_dedup import remove_common_blocks
from offerflow.llm.minhash import drop_near_duplicates
from offerflow.llm.queries import (
    read_table,
    assign_round_robin_weights,
    compute_shard_count,
)
from offerflow.session import build_session
from offerflow.sources.workspace import materialize

# Cosine similarity between unrelated profiles is centered on 0, with a spread of a quarter of this threshold.
MIN_LANGUAGE_SCORE = 0.09


def _pack_unused_columns(docs: DataFrame, *used_columns: str) -> DataFrame:
    """Select ``used_columns`` and pack the rest into a struct so that a stage's output cannot overwrite them."""
    return docs.select(
        *used_columns, F.struct("*").dropFields(*used_columns).alias("others")
    )


def _unpack_columns(
    packed: DataFrame, docs: DataFrame, *used_columns: str
) -> DataFrame:
    """Reverse ``_pack_unused_columns``, restoring the columns of ``docs`` in their original order."""
    return packed.select(
        *[
            name if name in used_columns else F.col("others")[name].alias(name)
            for name in docs.columns
        ]
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on labelled documents, predict ``lang`` for all, and drop unidentified texts.

    Texts that are null or contain no letters are dropped. If no document is labelled, the rest are unchanged.
    """
    profiles = train_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_pack_unused_columns(docs, "text"), profiles)
    identified = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _unpack_columns(
        identified.withColumnRenamed("lang_pred", "lang"), docs, "text", "lang"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or empty are unchanged.
    """
    deduplicated = remove_common_blocks(
        _pack_unused_columns(docs, "doc_id", "text", "n_chars")
    )
    is_changed = F.col("removed_chars") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    retained = deduplicated.filter(~is_changed | (F.col("text") != "")).withColumn(
        "n_chars", n_chars
    )
    return _unpack_columns(retained, docs, "doc_id", "text", "n_chars")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts without words match no other document. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle whole documents to match the source weights, targeting the input's total word count.

    Each document is sampled zero to three times and keeps its id. A null source is treated as a regular source.
    """
    used_columns = ("doc_id", "text", "source")
    sources = mixing.measure_sources(
        _pack_unused_columns(docs, *used_columns),
        mixing.word_count("text"),
        key=["doc_id", "text"],
    )
    targets = mixing.allocate_target_sizes(
        sources.sizes, assign_round_robin_weights(sources.sizes)
    )
    return _unpack_columns(
        mixing.mix_sources(sources, targets, compute_shard_count(targets)),
        docs,
        *used_columns
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` (null for null text) and add a ``round_trip`` verification flag."""
    return sentence_pieces.encode(
        docs, sentence_pieces.PieceModel.load(), verify=True
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentence_piece_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared folder for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--out", required=True, help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(arguments.out)
