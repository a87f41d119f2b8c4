"""Default reporting period and cutoff dates for the built-in queries."""

from datetime import date

# The batch history begins on the day after the base snapshot was stored.
FIRST_DAY = date(2024, 2, 5)
LAST_DAY = date(2024, 3, 31)

# The end of the two weeks of archived pages and batch files, and the subsequent cleanup dates.
CATCH_UP_DAY = date(2024, 2, 18)
CLEANUP_DAY = date(2024, 2, 26)
ARCHIVE_DAY = date(2024, 3, 6)

# Train/test cutoffs: models train only on data known before these dates, so later offers are held out.
REPOST_TEST_DAY = date(2024, 3, 11)
ESTIMATE_TEST_DAY = date(2024, 3, 18)
FORECAST_DAY = date(2024, 3, 25)
