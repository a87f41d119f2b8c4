"""Temporary directories on shared storage that all executors can access and that survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from offerflow.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerflow-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, application-scoped path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/offerflow-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet under the checkpoint directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size statistics
    for choosing a join strategy. The temporary directory is deleted when the application exits.
    """
    spark = rows.sparkSession
    temp_dir = new_temp_path(spark, prefix)
    # The write fails if the directory exists, so pre-existing data is never registered for deletion.
    rows.write.partitionBy(*partition_by).parquet(temp_dir, mode="errorifexists")
    filesystem.remove_at_exit(spark, temp_dir)
    return spark.read.schema(rows.schema).parquet(temp_dir)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files as each write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
