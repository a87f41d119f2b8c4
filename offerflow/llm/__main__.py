"""Run one of the ready-made corpus queries and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from offerflow.llm import queries
from offerflow.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.substring_dedup,
        queries.line_dedup,
        queries.minhash_near_dedup,
        queries.embedding_near_dedup,
        queries.exact_top_k,
        queries.language_id,
        queries.source_mix,
        queries.hilbert_shards,
        queries.sentence_piece_tokens,
        queries.chat_sequences,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m offerflow.llm", description=__doc__
    )
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument("--out", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
