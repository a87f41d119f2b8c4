"""Predefined queries that take ``(spark, data_dir)``. Each applies one operator to a full corpus table."""

from collections.abc import Iterable, Mapping
from itertools import cycle
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.llm import mixing, sentence_pieces
from offerflow.llm.chat import format_chats
from offerflow.llm.embedding_dedup import cluster_near_duplicate_vectors
from offerflow.llm.language_id import identify_languages, train_profiles
from offerflow.llm.line_dedup import remove_common_blocks
from offerflow.llm.minhash import MinHashConfig, cluster_near_duplicates
from offerflow.llm.sharding import shard_by_curve
from offerflow.llm.substring_dedup import remove_repeated_passages
from offerflow.llm.top_k import find_top_k_inner_products
from offerflow.llm.vectors import quantise
from offerflow.sources.workspace import materialize

# Limit each shard to about 100 MB of text, with a minimum shard count so that small mixes can be read in parallel.
WORDS_PER_SHARD = 16_000_000
MIN_SHARDS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_round_robin_weights(sources: Iterable[str | None]) -> dict[str | None, int]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle([5, 2, 1])))


def compute_shard_count(targets: Mapping[str | None, float]) -> int:
    """Return the number of shards for a mix with the given target word counts."""
    return max(ceil(sum(targets.values()) / WORDS_PER_SHARD), MIN_SHARDS)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents and report the removed spans."""
    return remove_common_blocks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 4-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and degree, linking pairs with the same label and cosine similarity >= 0.93."""
    return cluster_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by quantised inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("embedding")
    )
    return find_top_k_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on the 80% that are not ``held_out``."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    profiles = train_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled size and shards in a corpus-sized mix using ``assign_round_robin_weights``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sources = mixing.measure_sources(docs, mixing.word_count("text"))
    targets = mixing.allocate_target_sizes(
        sources.sizes, assign_round_robin_weights(sources.sizes)
    )
    mixed_df = materialize(
        mixing.mix_sources(sources, targets, compute_shard_count(targets)), "mix"
    )
    return mixing.audit_mix(sources, targets, mixed_df)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards clustered by source, language and length."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang", "n_chars"
    )
    sharded_df = shard_by_curve(
        docs, ["source", "lang", "n_chars"], shards=8, weight=F.octet_length("text")
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def sentence_piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and report whether its token ids decode back to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = sentence_pieces.encode(
        docs, sentence_pieces.PieceModel.load(), verify=True
    )
    return encoded_df.select(
        "doc_id", F.array_size("token_ids").alias("n_tokens"), "token_ids", "round_trip"
    )


def chat_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation to formatted text, token ids and a loss mask."""
    return format_chats(
        read_table(spark, data_dir, "conversations"), sentence_pieces.PieceModel.load()
    )
