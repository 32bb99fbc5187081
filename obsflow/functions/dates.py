"""Calendar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import ISO_DATE


def parse_date(c) -> Column:
    """A ``YYYY-MM-DD`` text as a date.

    Null stays null; malformed text fails the job whatever the session's
    ANSI setting, as a preparation step must not silently lose dates.
    """
    x = F.col(c) if isinstance(c, str) else c
    parsed = try_date(x)
    bad = F.raise_error(F.concat(F.lit("malformed date: "), x))
    return F.when(x.isNull() | parsed.isNotNull(), parsed).otherwise(bad.cast("date"))


def year_text(date_col: Column) -> Column:
    """Calendar year of a date as text; null without a date."""
    return F.year(date_col).cast("string")


def try_date(c) -> Column:
    """A ``YYYY-MM-DD`` text as a date, null when absent or malformed."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.rlike(ISO_DATE), F.try_to_date(x, "yyyy-MM-dd"))
