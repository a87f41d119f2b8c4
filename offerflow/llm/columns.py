"""Helpers for adding result columns without name collisions between input and intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.functions.columns import with_pushdown_barrier


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions in joins and windows."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the struct created by ``pack_row``, adding ``columns`` and overwriting any with the same names."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns. The struct is evaluated once, regardless of downstream filters."""
    # Make the temporary name longer than every existing column name so it cannot collide.
    name = "record_" + "_" * max(map(len, df.columns))
    staged = df.withColumn(name, with_pushdown_barrier(struct_column))
    return staged.withColumns(
        {field: F.col(name)[field] for field in staged.schema[name].dataType.names}
    ).drop(name)
