"""Hash-bucketed Parquet storage, which avoids a shuffle when grouping by the bucket key.

Spark only tracks bucketing metadata in its catalog, so each directory is registered as an external table
just long enough to write or open it. Dropping the table does not delete the data files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table = f"offerflow_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket to a new, absolute ``path``. Data already partitioned this way is not reshuffled."""
    with _temporary_table(df.sparkSession) as table:
        df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key).saveAsTable(
            table, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read data written by ``write_bucketed``. The key and bucket count must match those used to write it."""
    with _temporary_table(spark) as table:
        bucket_spec = f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION :path",
            {"path": path},
        )
        return spark.table(table)
