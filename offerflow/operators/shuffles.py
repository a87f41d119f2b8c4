"""Join and repartition helpers for skewed keys and tables whose size Spark underestimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed(
    df: DataFrame,
    aggregated_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by ``join_keys`` so adaptive query execution (AQE) can split hot keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle. Spark would normally reuse
    the aggregate's partitioning and process a hot key in a single task. Adding the key hash as an extra join
    column forces a reshuffle of the aggregate.
    """
    left, right = [
        side.withColumn("key_hash", F.xxhash64(*join_keys))
        for side in (df, aggregated_df)
    ]
    return left.join(right, ["key_hash", *join_keys], how).drop("key_hash")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an exploded DataFrame, which Spark still estimates at its pre-explode size."""
    return df.hint("merge")


def repartition_for_explode(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by a unique key into ``spark.sql.shuffle.partitions`` partitions before a row fan-out.

    AQE would otherwise coalesce partitions based on the fan-out's input size rather than its output size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )
