"""Convert between skill tags and the stored requirements text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerflow.functions.columns import ColumnOrName, as_column
from offerflow.functions.text import fill_null_with_placeholder, strip
from offerflow.schema import NO_DATA

# Delimiter between skills in the stored text.
SKILL_SEPARATOR = " -"


def requirements_text(tags: ColumnOrName) -> Column:
    """Join tags in page order. An empty array gives '', and a null array gives the placeholder."""
    return fill_null_with_placeholder(strip(F.array_join(tags, SKILL_SEPARATOR)))


def skills_prefilter(requirements: ColumnOrName = "requisitos") -> Column:
    """Build a cheap predicate that can be pushed down to the scan and keeps every row with a skill."""
    requirements = as_column(requirements)
    return (requirements != NO_DATA) & (requirements != "")


def skill_set(requirements: ColumnOrName = "requisitos") -> Column:
    """Return the distinct lowercase skills in a requirements text, sorted by code point. Never null."""
    text = F.when(skills_prefilter(requirements), F.lower(requirements)).otherwise("")
    skills = F.transform(F.split(text, SKILL_SEPARATOR), strip)
    return F.sort_array(F.array_distinct(F.array_remove(skills, "")))
