"""Validate scraped rows against data quality rules and quarantine those that fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerflow.functions.text import strip
from offerflow.schema import SCRAPED_OFFERS, STRING, struct_of
from offerflow.sources.versioned import VersionedTable

_VALID, _QUARANTINE = "valid", "quarantine"
_OUTPUT_SCHEMA = StructType(
    [*SCRAPED_OFFERS, *struct_of(reasons=STRING, status=STRING)]
)


def with_failure_reasons(df: DataFrame, boards: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with the comma-separated names of the failed rules, or '' for valid rows."""
    rules = {
        "no_date": F.col("fecha").isNull(),
        "future_date": F.col("fecha") > F.col("batch_date"),
        "old_date": F.col("fecha") < F.col("batch_date"),
        "no_title": F.coalesce(strip("oferta_empleo"), F.lit("")) == "",
        "unknown_board": F.col("is_known").isNull(),
    }
    reasons = F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    known_boards = boards.select("plataforma", F.lit(True).alias("is_known"))
    return df.join(known_boards, "plataforma", "left").select(
        *df.columns, reasons.alias("reasons")
    )


class ValidationTables:
    """Valid and quarantined rows, stored as two partitions that are written in one pass and committed together."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = VersionedTable(
            spark, root, _OUTPUT_SCHEMA, partition_by=("status",)
        )

    def run(self, scraped_df: DataFrame, boards: DataFrame) -> None:
        """Split the scraped rows into the valid and quarantine partitions, overwriting any previous results."""
        status = F.when(F.col("reasons") == "", _VALID).otherwise(_QUARANTINE)
        self._table.replace(
            with_failure_reasons(scraped_df, boards).withColumn("status", status)
        )

    def valid(self) -> DataFrame:
        """Return the rows that passed validation, unchanged."""
        return (
            self._table.read()
            .filter(F.col("status") == _VALID)
            .drop("status", "reasons")
        )

    def quarantine(self) -> DataFrame:
        """Return the rows that failed validation, with their ``reasons``."""
        return self._table.read().filter(F.col("status") == _QUARANTINE).drop("status")

    def verdicts(self) -> DataFrame:
        """Return ``row_id``, ``is_valid`` and ``reasons`` for both valid and quarantined rows."""
        return self._table.read().select(
            "row_id", (F.col("status") == _VALID).alias("is_valid"), "reasons"
        )
