"""Hilbert curve sharding using only built-in Spark expressions.

Each metadata dimension is quantised by rank, and the resulting cell is mapped to a Hilbert index. Rows are sorted by
that index and split into contiguous ranges. Rows that are close on the curve are close in every dimension, so
readers can skip files using min/max statistics on any dimension.
"""

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.columns import ColumnOrName, as_column
from offerflow.llm.columns import pack_row, unpack_row
from offerflow.sources.workspace import materialize

MAX_DIMENSIONS = 5
MAX_BITS = 10

# Limit the curve to 2 ** 20 cells to bound the size of the broadcast per-cell table.
_CURVE_BITS = 20
# Bits needed to store the curve's orientation within a cube (dimensions * 2**dimensions possible states).
_STATE_BITS = 8


def _build_transition_table(dimensions: int) -> list[int]:
    """Build a lookup table from (orientation, cube corner) to the corner's curve position and sub-cube orientation.

    An orientation consists of the curve's entry corner and exit axis (Hamilton, 2006).
    """
    num_corners = 1 << dimensions

    def to_gray_code(value: int) -> int:
        return value ^ (value >> 1)

    def rotate_left(corner: int, shift: int) -> int:
        return ((corner << shift) | (corner >> (dimensions - shift))) % num_corners

    def count_trailing_ones(value: int) -> int:
        return (value ^ (value + 1)).bit_length() - 1

    table = [0] * (dimensions * num_corners * num_corners)
    for state in range(dimensions * num_corners):
        axis, entry = divmod(state, num_corners)
        for position in range(num_corners):
            corner = rotate_left(to_gray_code(position), axis + 1) ^ entry
            next_entry = entry ^ rotate_left(
                to_gray_code(max(position - 1, 0) & ~1), axis + 1
            )
            next_axis = (
                axis + 1 + (count_trailing_ones((position - 1) | 1) if position else 0)
            ) % dimensions
            table[state * num_corners + corner] = (
                (position << _STATE_BITS) + next_axis * num_corners + next_entry
            )
    return table


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates are less than ``2 ** bits``."""
    if not (1 <= len(coords) <= MAX_DIMENSIONS and 1 <= bits <= MAX_BITS):
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions of 1 to {MAX_BITS} bits"
        )
    table = F.expr(
        f"array({', '.join(map(str, _build_transition_table(len(coords))))})"
    )

    def apply_transition(acc: Column, level: Column) -> Column:
        state = acc.bitwiseAND((1 << _STATE_BITS) - 1)
        corner = sum(
            F.getbit(coord, level).cast("int") * (1 << axis)
            for axis, coord in enumerate(coords)
        )
        return F.shiftleft(acc - state, len(coords)) + F.get(
            table, F.shiftleft(state.cast("int"), len(coords)) + corner
        )

    levels = F.sequence(F.lit(bits - 1), F.lit(0))
    return F.shiftright(
        F.aggregate(levels, F.lit(0).cast("long"), apply_transition), _STATE_BITS
    )


def _compute_quantile_boundaries(
    df: DataFrame, dimensions: Sequence[Column], bits: int
) -> list[list]:
    """Return the lower bounds of ``2 ** bits`` equal-frequency cells for each dimension.

    Quantiles are exact. Distinct values are ranked per range partition; only partition totals go to a single task.
    """
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    values_df = df.select(
        *[dimension.alias(name) for dimension, name in zip(dimensions, value_cols)]
    )
    axis = sum((1 - F.grouping(name)) * index for index, name in enumerate(value_cols))
    counts_df = values_df.groupingSets(
        [[name] for name in value_cols], *value_cols
    ).agg(axis.alias("axis"), F.count("*").alias("n"))
    ranges_df = materialize(counts_df, "values").repartitionByRange("axis", *value_cols)
    partitioned_df = materialize(
        ranges_df.withColumn("slice", F.spark_partition_id()), "values"
    )

    axis_window = Window.partitionBy("axis")
    offsets_df = (
        partitioned_df.groupBy("axis", "slice")
        .agg(F.sum("n").alias("size"))
        .withColumn(
            "start", F.sum("size").over(axis_window.orderBy("slice")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(axis_window))
    )
    end_rank = F.col("start") + F.sum("n").over(
        Window.partitionBy("axis", "slice").orderBy(*value_cols)
    )

    def count_cells_before(rank: Column) -> Column:
        return F.ceil(rank * (1 << bits) / F.col("total"))

    # Broadcasts one row per dimension and shuffle partition, and collects at most one row per cell.
    boundary_rows = (
        partitioned_df.join(F.broadcast(offsets_df), ["axis", "slice"])
        .select(
            "axis",
            *value_cols,
            count_cells_before(end_rank - F.col("n")).alias("cell"),
            count_cells_before(end_rank).alias("next_cell"),
        )
        .filter(F.col("cell") < F.col("next_cell"))
        .collect()
    )

    def get_boundaries(axis: int) -> list:
        value_by_cell = {
            row["cell"]: row[value_cols[axis]]
            for row in boundary_rows
            if row["axis"] == axis
        } or {0: None}
        start_cells = sorted(value_by_cell)
        return [
            value_by_cell[start_cells[bisect_right(start_cells, cell) - 1]]
            for cell in range(1 << bits)
        ]

    return [get_boundaries(axis) for axis in range(len(value_cols))]


def _find_cell_index(value: Column, starts: list) -> Column:
    """Binary search for the last cell whose lower bound is at most ``value``. Nulls sort first."""
    bounds = F.array(*map(F.lit, starts))
    steps = F.array(
        *[F.lit(len(starts) >> level) for level in range(1, len(starts).bit_length())]
    )

    def advance(cell: Column, step: Column) -> Column:
        bound = F.get(bounds, cell + step)
        return F.when(bound.isNull() | (bound <= value), cell + step).otherwise(cell)

    return F.aggregate(steps, F.lit(0), advance)


def _with_curve_slice(df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Add each row's curve partition as ``slice``. The ``lot`` salt spreads skewed cells across partitions."""
    offset_in_cell = F.least(
        F.floor(F.col("cell_weight") * F.col("lot")), F.col("cell_weight") - 1
    )
    joined_df = df.join(F.broadcast(cells_df), "curve_index").withColumn(
        "reached", F.col("weight_before") + offset_in_cell
    )
    return joined_df.select(
        *df.columns, F.expr("reached div slice_weight").cast("int").alias("slice")
    )


def _with_global_row_index(indexed_df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``before``, a zero-based row index ordered by ``curve_index`` and ``lot``, and also return the row count.

    Spark's range partitioning balances row counts, which would cause skew because long texts cluster on the curve.
    These partitions are balanced by weight instead, and their offsets are computed before any text is shuffled.
    """
    num_partitions = int(
        indexed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keys_df = materialize(indexed_df.drop("row"), "curve")
    # The two tables sorted in a single task and broadcast are bounded: one row per cell and one row per partition.
    cells_df = keys_df.groupBy("curve_index").agg(F.sum("weight").alias("cell_weight"))
    weight_cols = {
        "weight_before": F.sum("cell_weight").over(Window.orderBy("curve_index"))
        - F.col("cell_weight"),
        "slice_weight": F.ceil(
            F.sum("cell_weight").over(Window.partitionBy()) / num_partitions
        ),
    }
    cells_df = materialize(cells_df.withColumns(weight_cols), "cells")
    offset = F.sum("count").over(Window.orderBy("slice")) - F.col("count")
    offsets_df = (
        _with_curve_slice(keys_df, cells_df)
        .groupBy("slice")
        .count()
        .select("slice", offset.alias("start"))
    )

    curve_window = Window.partitionBy("slice").orderBy("curve_index", "lot")
    partitioned_df = _with_curve_slice(indexed_df, cells_df).repartitionById(
        num_partitions, "slice"
    )
    ranked_df = partitioned_df.withColumn(
        "place", F.row_number().over(curve_window)
    ).join(F.broadcast(offsets_df), "slice")
    return (
        ranked_df.withColumn("before", F.col("start") + F.col("place") - 1),
        keys_df.count(),
    )


def shard_by_curve(
    df: DataFrame,
    dimensions: Sequence[ColumnOrName],
    shards: int,
    key: Sequence[ColumnOrName] = ("doc_id",),
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, a consecutive zero-based index within the shard.

    Shards are contiguous curve ranges whose row counts differ by at most one. With fewer rows than shards, trailing
    shards are empty. ``dimensions`` may be of any orderable type, and nulls sort first. Rows within a cell are
    ordered by a hash of ``key``, so cells can be arbitrarily skewed. Remaining ties, such as duplicate rows, get
    adjacent slots in unspecified order. ``weight`` approximates a row's size and balances tasks, not shards.

    ``df`` must be deterministic across reads. It is shuffled once, without forcing a shard through a single task.
    Input columns, including null and large values, pass through unchanged unless an output column has the same name.
    Empty input produces empty output.
    """
    if shards < 1 or not 1 <= len(dimensions) <= MAX_DIMENSIONS:
        raise ValueError(
            f"there must be at least one shard, and 1 to {MAX_DIMENSIONS} dimensions"
        )
    columns = [as_column(dimension) for dimension in dimensions]
    bits = min(_CURVE_BITS // len(dimensions), MAX_BITS)
    cell_cols = {
        f"cell_{axis}": cell
        for axis, cell in enumerate(
            map(
                _find_cell_index,
                columns,
                _compute_quantile_boundaries(df, columns, bits),
            )
        )
    }
    indexed_df = df.select(
        pack_row(),
        (F.shiftrightunsigned(F.xxhash64(*key), 11) / 2**53).alias("lot"),
        F.greatest(
            as_column(F.lit(1) if weight is None else weight).cast("long"), F.lit(1)
        ).alias("weight"),
        *[cell.alias(name) for name, cell in cell_cols.items()],
    ).select(
        "row",
        "lot",
        "weight",
        hilbert_index(list(map(F.col, cell_cols)), bits).alias("curve_index"),
    )
    ranked_df, row_count = _with_global_row_index(indexed_df)

    # Distribute the remainder by giving the first shards one extra row each.
    (base_size, remainder), row_index = divmod(row_count, shards), F.col("before")
    shard = F.greatest(
        F.floor(row_index / (base_size + 1)),
        F.floor((row_index - remainder) / max(base_size, 1)),
    )
    slot = row_index - shard * base_size - F.least(shard, F.lit(remainder))
    return unpack_row(
        ranked_df, curve_index=F.col("curve_index"), shard=shard.cast("int"), slot=slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``shard_by_curve`` output to a new directory as Parquet partitioned by ``shard``, without a shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
