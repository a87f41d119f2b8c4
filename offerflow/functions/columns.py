"""General helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Accept a column name wherever a column is expected, as Spark's own functions do."""
    return F.col(column) if isinstance(column, str) else column


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters do not re-evaluate ``expr``. Use at most once per ``select``.

    Spark pushes a filter below a projection by inlining the projected expression at every reference in
    the filter. It does not push through a generator, so the expression is wrapped in a single-row ``explode``.
    """
    return F.explode(F.array(expr))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the ``value_col`` with the highest ``count_col``, breaking ties by the smallest value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]
