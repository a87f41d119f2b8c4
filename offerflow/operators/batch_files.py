"""Validate and parse the collectors' CSV files, given as rows of ``file_path`` and ``csv_text``.

A malformed file is rejected entirely. Spark's CSV reader is too permissive for this: it accepts a file truncated
inside its last quoted field. The format is therefore defined by regular expressions, which run in the JVM.
Their quantifiers are possessive, so matching takes linear time and constant stack space on any file.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.functions.columns import with_pushdown_barrier
from offerflow.functions.dates import (
    batch_file_date,
    days_late,
    parse_iso_date,
    log_file_date,
)
from offerflow.operators.merge import cast_fecha
from offerflow.schema import (
    CSV_HEADER,
    LOG_RETENTION_DAYS,
    OFFER_COLUMNS,
    RETENTION_DAYS,
)

OK = "ok"
STRAY = "stray"
UNREADABLE = "unreadable"
BAD_DATE = "bad_date"
AUDIT_COLUMNS = ("file_path", "batch_date", "verdict", "record_count")
_LINEAGE_COLUMNS = ("file_path", "batch_date")

_LINE_BREAK_PATTERN = r"(?:\r?\n)"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED_FIELD_PATTERN = r'(?!")[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_FIELD_PATTERN = f"(?>{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"
_HEADER_PATTERN = ",".join(f'(?:{name}|"{name}")' for name in CSV_HEADER)
_VALID_FILE_PATTERN = rf"\A{_LINE_BREAK_PATTERN}*+{_HEADER_PATTERN}(?:{_LINE_BREAK_PATTERN}++{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(CSV_HEADER) - 1}}}+)*+{_LINE_BREAK_PATTERN}*+\z"
# In a well-formed file, group 1 captures a record after the header and group 2 captures its first field.
_NEXT_RECORD_PATTERN = rf"(?:\A{_LINE_BREAK_PATTERN}*+{_HEADER_PATTERN}|\G){_LINE_BREAK_PATTERN}++(({_FIELD_PATTERN})(?:,{_FIELD_PATTERN})++)"


def _unquote(field: Column) -> Column:
    """Remove CSV quoting from a field. An empty unquoted field becomes null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _is_malformed_date(field: Column) -> Column:
    return ~field.isin("", '""') & parse_iso_date(_unquote(field)).isNull()


def landed_on_time() -> Column:
    """Return whether a file arrived by the end of the business day in its file name."""
    return days_late("landed_at", batch_file_date("file_path")) <= 0


def audit_files(files: DataFrame) -> DataFrame:
    """Add ``batch_date``, ``verdict`` and ``record_count`` to each file.

    The verdict is 'stray' if the file name has no date, 'unreadable' unless the file is the header followed by
    twelve-field records, 'bad_date' if a record has an invalid non-empty date, and otherwise 'ok'.
    """
    text = F.col("csv_text")
    dates = F.col("record_dates")
    is_well_formed = F.col("batch_date").isNotNull() & text.rlike(_VALID_FILE_PATTERN)
    verdict = (
        F.when(F.col("batch_date").isNull(), STRAY)
        .when(dates.isNull(), UNREADABLE)
        .when(F.exists(F.array_distinct(dates), _is_malformed_date), BAD_DATE)
        .otherwise(OK)
    )
    return (
        files.withColumn("batch_date", batch_file_date("file_path"))
        .withColumn(
            "record_dates",
            with_pushdown_barrier(
                F.when(
                    is_well_formed,
                    F.regexp_extract_all(text, F.lit(_NEXT_RECORD_PATTERN), 2),
                )
            ),
        )
        .withColumns(
            {"verdict": verdict, "record_count": F.array_size(dates).cast("long")}
        )
        .drop("record_dates")
    )


def get_rejected_files(audited_files: DataFrame) -> DataFrame:
    """Return the audit rows of the files that failed validation."""
    return audited_files.filter(F.col("verdict") != OK).select(*AUDIT_COLUMNS)


def parse_raw_records(
    audited_files: DataFrame,
    origin: Sequence[str] = _LINEAGE_COLUMNS,
    verdicts: Sequence[str] = (OK,),
) -> DataFrame:
    """Parse files with the given ``verdicts`` into records of the ``origin`` lineage columns and twelve string fields."""
    record = F.explode(F.regexp_extract_all("csv_text", F.lit(_NEXT_RECORD_PATTERN), 1))
    fields = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    values = [
        _unquote(F.col("fields")[index]).alias(name)
        for index, name in enumerate(OFFER_COLUMNS)
    ]
    return (
        audited_files.filter(F.col("verdict").isin(*verdicts))
        .select(*origin, record.alias("record"))
        .select(*origin, with_pushdown_barrier(fields).alias("fields"))
        .select(*origin, *values)
    )


def records(
    audited_files: DataFrame, origin: Sequence[str] = _LINEAGE_COLUMNS
) -> DataFrame:
    """Return the output of ``parse_raw_records`` cast to the offer schema's types."""
    return cast_fecha(parse_raw_records(audited_files, origin))


def find_expired_files(batches: DataFrame, logs: DataFrame, as_of: date) -> DataFrame:
    """Return the batch and log files, identified by ``file_path``, that have reached their retention limit.

    A file expires on the day it reaches the limit, whereas an offer of that age is still active.
    """

    def filter_expired(
        files: DataFrame, kind: str, file_date: Column, retention_days: int
    ) -> DataFrame:
        dated_files = files.select(
            F.lit(kind).alias("kind"),
            "file_path",
            with_pushdown_barrier(file_date).alias("file_date"),
        )
        return dated_files.withColumn(
            "age_days", F.datediff(F.lit(as_of), "file_date")
        ).filter(F.col("age_days") >= retention_days)

    expired_batches = filter_expired(
        batches, "batch", batch_file_date("file_path"), RETENTION_DAYS
    )
    expired_logs = filter_expired(
        logs.select("file_path").distinct(),
        "log",
        log_file_date("file_path"),
        LOG_RETENTION_DAYS,
    )
    return expired_batches.unionByName(expired_logs)
