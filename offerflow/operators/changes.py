"""Change data capture: diff two snapshots and apply the changes to a replica."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.schema import OFFER_COLUMNS, OFFER_KEY


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per offer that was 'added', 'expired' or 'renewed', with ``old_fecha`` and ``new_fecha``."""
    combined = old.withColumnRenamed("fecha", "old_fecha").unionByName(
        new.withColumnRenamed("fecha", "new_fecha"), allowMissingColumns=True
    )
    dates = combined.groupBy(*OFFER_KEY).agg(
        F.max("old_fecha").alias("old_fecha"), F.max("new_fecha").alias("new_fecha")
    )
    old_date = F.col("old_fecha")
    new_date = F.col("new_fecha")
    change_kind = (
        F.when(old_date.isNull(), "added")
        .when(new_date.isNull(), "expired")
        .otherwise("renewed")
    )
    return dates.filter(~old_date.eqNullSafe(new_date)).select(
        *OFFER_KEY, change_kind.alias("change_kind"), old_date, new_date
    )


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes in ``changes`` to ``target``. The operation is idempotent."""
    existing_rows = target.select(*OFFER_COLUMNS, F.lit(False).alias("changed"))
    changed_rows = changes.select(
        F.col("new_fecha").alias("fecha"), *OFFER_KEY, F.lit(True).alias("changed")
    )
    merged = (
        existing_rows.unionByName(changed_rows)
        .groupBy(*OFFER_KEY)
        .agg(F.max_by("fecha", "changed").alias("fecha"))
    )
    # An expired offer's null date overrides the existing date and acts as a tombstone.
    return merged.filter(F.col("fecha").isNotNull()).select(*OFFER_COLUMNS)
