"""Synthetic test documents and reference implementations shared by several operator tests."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerflow.sources.tables import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """count document end facts first marks node original place position rank record row slice start tag tie
matched_document ticket block number name cut size_ a.b""".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def create_partitioned_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with multiple partitions."""
    return create_small_dataframe(
        spark, [tuple(row) for row in rows], StructType.fromDDL(schema_ddl)
    ).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_partitioned_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each filled with its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def preserves_conflicting_columns(rows: Iterable[dict]) -> bool:
    """Return whether ``CONFLICTING_COLUMNS`` still have the values set by ``with_conflicting_columns``."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def find_component_min_ids(
    ids: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, comparing all pairs."""
    components = {node_id: {node_id} for node_id in ids}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node_id: min(members) for node_id, members in components.items()}
