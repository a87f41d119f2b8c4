"""Column expressions and matrix helpers for embedding vectors."""

from math import inf

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from offerflow.functions.columns import ColumnOrName


def is_finite(vector: ColumnOrName) -> Column:
    """Check that the vector is non-null and all its components are finite numbers. Never returns null."""
    # Spark sorts NaN above infinity.
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < inf), F.lit(False)
    )


def quantise(vector: ColumnOrName, scale: int) -> Column:
    """Multiply each component by ``scale`` in double precision and floor it. Return null for non-finite vectors."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in double precision, avoiding overflow. Zero rows stay zero."""
    matrix = matrix.astype(float)
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
