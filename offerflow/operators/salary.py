"""Parse amounts from free-text salaries."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.functions.columns import with_pushdown_barrier
from offerflow.functions.text import remove_substrings

# Pay period patterns used by job boards, and the annualization factor for each period.
_HOURLY = "(?i)hora|b/h"
_MONTHLY = "(?i)mes|b/m"
PERIODS_PER_YEAR = {"hour": 1800, "month": 12, "year": 1}

_CURRENCY = "€"
_NUMBER = r"[0-9]++(?:[.,][0-9]++)*+"
# Applied after removing thousands separators: at most twelve digits and one decimal comma.
_VALID_NUMBER = r"\A(?:[0-9]{1,12}|(?=.{3,13}\z)[0-9]+,[0-9]+)\z"
_AMOUNT_TYPE = "decimal(23,11)"


def _parse_amount(raw_number: Column) -> Column:
    cleaned_number = remove_substrings(raw_number, ".")
    return F.when(
        cleaned_number.rlike(_VALID_NUMBER),
        F.replace(cleaned_number, F.lit(","), F.lit(".")).cast(_AMOUNT_TYPE),
    )


def may_contain_salary() -> Column:
    """Return a cheap prefilter that matches every parseable ``salario`` and can be pushed down to the scan."""
    return F.col("salario").contains(_CURRENCY)


def with_parsed_salary(df: DataFrame) -> DataFrame:
    """Add ``low_eur``, ``high_eur``, ``pay_period`` and ``annual_eur``, with amounts as exact decimals.

    A salary is parseable if it has a euro sign and one or two numbers, with dots as thousands separators and
    a decimal comma. Otherwise all four columns are null. ``annual_eur`` is the annualized midpoint of the range.
    """
    salary_text = F.col("salario")
    numbers = F.col("pay_numbers")
    bounds = F.when(
        F.size(numbers) <= 2,
        F.array(
            *[
                _parse_amount(F.try_element_at(numbers, F.lit(index)))
                for index in (1, -1)
            ]
        ),
    )
    matches = F.when(
        may_contain_salary(), F.regexp_extract_all(salary_text, F.lit(_NUMBER), 0)
    )
    parsed_df = df.withColumn("pay_numbers", with_pushdown_barrier(matches)).withColumn(
        "pay_ends", with_pushdown_barrier(bounds)
    )

    first = F.col("pay_ends")[0]
    last = F.col("pay_ends")[1]
    period = (
        F.when(salary_text.rlike(_HOURLY), "hour")
        .when(salary_text.rlike(_MONTHLY), "month")
        .otherwise("year")
    )
    periods_per_year = F.create_map(
        *[F.lit(value) for entry in PERIODS_PER_YEAR.items() for value in entry]
    )
    salary_columns = {
        "low_eur": F.least(first, last),
        "high_eur": F.greatest(first, last),
        "pay_period": period,
    }
    return (
        parsed_df.withColumns(
            {
                name: F.when(first.isNotNull() & last.isNotNull(), value)
                for name, value in salary_columns.items()
            }
        )
        .withColumn(
            "annual_eur",
            (first + last)
            * F.lit(Decimal("0.5"))
            * periods_per_year[F.col("pay_period")].cast("short"),
        )
        .drop("pay_numbers", "pay_ends")
    )
