"""Reports on collector logs. Input rows have ``file_path``, ``line_no`` and ``line_text`` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.columns import with_pushdown_barrier
from offerflow.functions.dates import parse_iso_date

# Patterns for the collector log format, 'yyyy-MM-dd HH:mm:ss - LEVEL - [job] - message', and messages with metrics.
_LOG_ENTRY_PATTERN = r"\A[0-9-]{10} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] - ([A-Z]+) - \[[^\]]*\] - "
_PAGE_LOADED_PATTERN = "página [0-9]+ recibida"
_MERGE_LOG_PATH_PATTERN = r"/log_Fusion_([0-9-]{10})\.log\z"
_MERGE_COUNT_LABELS = {
    "rows_before": "base leída",
    "rows_in": "lote leído",
    "rows_after": "base guardada",
}


def run_summaries(lines: DataFrame) -> DataFrame:
    """Summarize each log file: entries, unparsed lines, warnings, errors, loaded pages and duration in seconds."""
    text = F.col("line_text")
    timestamp = F.col("second")
    level = F.col("level")
    hours, minutes, seconds = [
        F.substring(text, start, 2).cast("long") for start in (12, 15, 18)
    ]
    epoch_second = (
        (F.unix_date(parse_iso_date(F.substring(text, 1, 10))) * 24 + hours) * 60
        + minutes
    ) * 60 + seconds
    is_entry = timestamp.isNotNull()
    # Parse before deduplicating to avoid shuffling the line text.
    parsed = lines.withColumn(
        "second", F.when(text.rlike(_LOG_ENTRY_PATTERN), epoch_second)
    ).select(
        "file_path",
        "line_no",
        timestamp,
        F.when(is_entry, F.regexp_extract(text, _LOG_ENTRY_PATTERN, 1)).alias("level"),
        (is_entry & text.rlike(_LOG_ENTRY_PATTERN + _PAGE_LOADED_PATTERN)).alias(
            "is_page"
        ),
    )
    by_file = parsed.distinct().groupBy("file_path")
    return by_file.agg(
        F.count_if(is_entry).alias("entries"),
        F.count_if(~is_entry).alias("other_lines"),
        F.count_if(level == "WARNING").alias("warnings"),
        F.count_if(level == "ERROR").alias("errors"),
        F.count_if("is_page").alias("pages_loaded"),
        (F.max(timestamp) - F.min(timestamp)).alias("run_seconds"),
    )


def merge_continuity(lines: DataFrame) -> DataFrame:
    """Return logged row counts per collector and merge, and whether the starting count matches the last saved one."""

    def get_last_logged_count(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("line_no"))).alias(
            name
        )

    extracted_counts = {
        name: F.regexp_extract(
            "line_text", rf"\] - {message}: ([0-9]{{1,18}}) filas\z", 1
        )
        for name, message in _MERGE_COUNT_LABELS.items()
    }
    merges = (
        lines.filter(F.col("file_path").contains("/log_Fusion_"))
        .withColumns(
            {
                name: F.nullif(digits, F.lit("")).cast("long")
                for name, digits in extracted_counts.items()
            }
        )
        .groupBy("file_path")
        .agg(*map(get_last_logged_count, _MERGE_COUNT_LABELS))
        .withColumn(
            "run_date",
            with_pushdown_barrier(
                parse_iso_date(
                    F.regexp_extract("file_path", _MERGE_LOG_PATH_PATTERN, 1)
                )
            ),
        )
        .filter(F.col("run_date").isNotNull())
        .select(
            F.regexp_replace("file_path", _MERGE_LOG_PATH_PATTERN, "").alias("folder"),
            "run_date",
            *_MERGE_COUNT_LABELS,
        )
    )
    prior_window = (
        Window.partitionBy("folder")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_last_saved = merges.withColumn(
        "last_saved", F.last("rows_after", ignorenulls=True).over(prior_window)
    )
    return with_last_saved.withColumn(
        "continuous", F.col("rows_before") == F.col("last_saved")
    )
