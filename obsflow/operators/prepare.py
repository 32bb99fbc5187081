"""Normalisation of the raw station export.

The raw export has a row-number column, then 26 columns whose names are not
the observation field names.  Preparation drops the row number, renames the
26 columns by position, parses the date and derives the year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date, year_text
from ..functions.numbers import is_missing
from ..schema import EXPORT_FIELDS, RAW_INDEX


def drop_index(df: DataFrame, col: str = RAW_INDEX) -> DataFrame:
    """The table without its row-number column; fails if it is missing."""
    if col not in df.columns:
        raise ValueError(f"column {col!r} not found in {df.columns}")
    return df.drop(col)


def rename_positional(df: DataFrame, names: Sequence[str] = EXPORT_FIELDS) -> DataFrame:
    """All columns renamed by position."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def export_date(c: str = "date") -> Column:
    """The export's date text parsed as a date; missing text gives null."""
    return F.when(~is_missing(F.col(c)), parse_date(c))


def prepare_export(raw: DataFrame, typed_date: bool = True) -> DataFrame:
    """The 27-field observation table of the raw export.

    ``date`` becomes a date (or stays the validated text with
    ``typed_date=False``); ``year`` is its calendar year as text, null
    without a date.  Every other value is kept exactly as exported.
    """
    df = rename_positional(drop_index(raw))
    parsed = export_date("date")
    date_col = parsed.alias("date") if typed_date else F.col("date")
    return df.select(
        date_col,
        *[F.col(c) for c in EXPORT_FIELDS[1:]],
        year_text(parsed).alias("year"),
    )


def filter_by_date(df: DataFrame, day: str, col: str = "date") -> DataFrame:
    """Rows observed on one day (``YYYY-MM-DD``)."""
    return df.where(F.col(col) == F.lit(day))
