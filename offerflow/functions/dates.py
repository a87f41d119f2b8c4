"""Strict date parsing and business calendar helpers, independent of the system clock and session time zone."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerflow.functions.columns import ColumnOrName, as_column
from offerflow.functions.text import part, remove_substrings, strip
from offerflow.schema import BUSINESS_TIME_ZONE, RETENTION_DAYS

_SECONDS_PER_DAY = 86_400

# A cast also accepts '2024-02', whitespace and year 0, so the format is validated first.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_MONTH_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"

# (1-based position of the date token in the '_'-separated file name, extension to remove from that token).
_BATCH_FILENAME_SPEC = (2, ".csv")
_LOG_FILENAME_SPEC = (3, ".log")
# Matches a part file written by this library's scraper. Group 1 is the batch folder and group 2 the batch date.
SCRAPED_FILE_PATTERN = r"^((?:.*/)?batch_date=([0-9-]{10})/board=[0-9A-Za-z-]+)/part-[0-9]+-[0-9a-f-]{36}\.c[0-9]+\.csv$"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_month_year(text: ColumnOrName) -> Column:
    """Parse a d/M/yyyy date with optional zero padding, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_DAY_MONTH_YEAR_PATTERN),
        F.regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def _extract_filename_token(
    path: ColumnOrName, position: int, extension: str
) -> Column:
    return strip(
        remove_substrings(
            part(F.substring_index(path, "/", -1), "_", position), extension
        )
    )


def _extract_batch_date_text(path: ColumnOrName) -> Column:
    is_scraped = as_column(path).contains("batch_date=") & as_column(path).rlike(
        SCRAPED_FILE_PATTERN
    )
    return F.when(
        is_scraped, F.regexp_extract(path, SCRAPED_FILE_PATTERN, 2)
    ).otherwise(_extract_filename_token(path, *_BATCH_FILENAME_SPEC))


def batch_file_date(path: ColumnOrName) -> Column:
    """Return the date in a file name like ``<board>_<yyyy-MM-dd>.csv`` or a scraped batch's path, otherwise null."""
    return parse_iso_date(_extract_batch_date_text(path))


def matches_batch_dates(path: ColumnOrName, days: Iterable[date]) -> Column:
    """Check whether ``batch_file_date`` is in ``days``. Skips date parsing to stay cheap on large listings."""
    return _extract_batch_date_text(path).isin([day.isoformat() for day in days])


def batch_date_prefilter(path: ColumnOrName, day: date) -> Column:
    """Build a looser ``matches_batch_dates`` for Parquet pushdown. The extension may appear inside the date."""
    split_date_markers = [
        f"{_BATCH_FILENAME_SPEC[1]}{char}" for char in sorted(set(day.isoformat()))
    ]
    return reduce(
        or_, map(as_column(path).contains, [day.isoformat(), *split_date_markers])
    )


def log_file_date(path: ColumnOrName) -> Column:
    """Return the date in a file name like ``log_<job>_<yyyy-MM-dd>.log``, otherwise null."""
    return parse_iso_date(_extract_filename_token(path, *_LOG_FILENAME_SPEC))


def business_day(instant: ColumnOrName, zone: str = BUSINESS_TIME_ZONE) -> Column:
    """Return the calendar date of a timestamp in the business time zone."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(instant, zone))
    return F.date_from_unix_date(F.floor(local_seconds / _SECONDS_PER_DAY).cast("int"))


def days_late(
    landed_at: ColumnOrName = "landed_at", batch_date: ColumnOrName = "batch_date"
) -> Column:
    """Return a batch's arrival delay in days, in the business time zone. If positive, it missed its daily merge."""
    return F.datediff(business_day(landed_at), batch_date)


def retention_cutoff(
    as_of: date | Column, days: int | Column = RETENTION_DAYS
) -> Column:
    """Return the oldest posting date still within the retention period on ``as_of``."""
    return F.date_sub(F.lit(as_of), days)


def date_range(start: date | Column, end: date | Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``end`` is before ``start``."""
    start, end = F.lit(start), F.lit(end)
    return F.when(start <= end, F.sequence(start, end))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time between two timestamps, rounded down to whole seconds."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000)


def time_bucket(instant: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)
