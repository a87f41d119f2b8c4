"""Keys for identifying and ordering documents, including those with null or duplicate ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_sort_key(id_column: str) -> Column:
    """Return a non-null sort key for an id column, with null ids sorting last."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1))


def document_key() -> Column:
    """Return a key that orders documents by ``doc_id``, breaking ties by a hash of ``text``.

    Rows with the same id and text are duplicates of one document and share a key.
    """
    return F.struct(
        id_sort_key("doc_id").alias("rank"), F.xxhash64("text").alias("tag")
    )
