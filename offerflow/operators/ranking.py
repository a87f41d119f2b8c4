"""Compute exact row numbers and quantiles without moving a table or large group into a single partition.

Rows are range-partitioned, and only the per-partition counts are combined to compute each partition's offset.
Spark resamples range boundaries on every evaluation, so the partitioned data is materialized first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.columns import ColumnOrName
from offerflow.sources.workspace import materialize

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``.

    Spark applies the window group limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def add_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``. The ordering must have no ties."""
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumns({"slice": F.spark_partition_id(), "position": position}),
        "ordered",
    )
    offset = F.sum("count").over(Window.orderBy("slice")) - F.col("count")
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    partition_offsets = F.broadcast(
        materialized_df.groupBy("slice").count().select("slice", offset.alias("start"))
    )
    return materialized_df.join(partition_offsets, "slice").select(
        *df.columns, (F.col("start") + F.col("position") + 1).alias(output_col)
    )


def sort_by_recency(df: DataFrame) -> DataFrame:
    """Add ``recency_no``, ordered by ``fecha`` descending with nulls last and ties broken by ``row_id``."""
    return add_row_number(
        df, [F.desc_nulls_last("fecha"), F.asc("row_id")], "recency_no"
    )


def describe_groups(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's row count (``rows``), non-null count (``values``), ``mean`` and named ``quantiles``.

    Quantiles are exact and linearly interpolated. Values are pre-aggregated into a histogram before sorting.
    """
    # Wrap the group key in a struct to make the join null-safe.
    histogram = df.groupBy(
        F.struct(group_col).alias("key"), F.col(value_col).alias("value")
    ).agg(F.count("*").alias("rows"), F.count(value_col).alias("weight"))
    partitioned_df = histogram.repartitionByRange("key", "value")
    materialized_df = materialize(
        partitioned_df.withColumn("slice", F.spark_partition_id()), "values"
    )

    group_window = Window.partitionBy("key")
    partition_offsets = (
        materialized_df.groupBy("key", "slice")
        .agg(F.sum("weight").alias("size"))
        .withColumn(
            "start", F.sum("size").over(group_window.orderBy("slice")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
    )
    cumulative_count = F.col("start") + F.sum("weight").over(
        Window.partitionBy("key", "slice").orderBy("value")
    )
    cumulative_df = materialized_df.join(
        partition_offsets, ["key", "slice"]
    ).withColumn("end", cumulative_count)

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("end") > index, F.col("value")))

    def compute_quantile(fraction: float) -> Column:
        position = (F.col("total") - 1) * fraction
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_df.groupBy(F.col("key")[group_col].alias(group_col)).agg(
        F.sum("rows").alias("rows"),
        F.sum("weight").alias("values"),
        F.try_divide(F.sum(F.col("value") * F.col("weight")), F.sum("weight")).alias(
            "mean"
        ),
        *[
            compute_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ],
    )
