"""Column profiles of the station export: types, missing values, distinct
values, missing-value markers and yearly row counts.

Profiles unpivot the table to (column, value) pairs and group by column:
a narrow aggregation that stays inside generated code, where one wide
aggregate over every column would not.  The pairs never cross the
network; Spark aggregates them map-side and shuffles one partial row per
column and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import try_date, year_text
from ..functions.numbers import is_marker, is_missing, numeral, whole_number
from ..operators.prepare import export_date
from ..schema import MISSING_MARKER, RAW_COLUMNS, RAW_MEASURES


def unpivot(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``keep`` columns, ``column_name``
    and ``value`` (the column's value as text)."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    return df.select(*keep, F.inline(pairs))


def infer_types(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """A type for each column from all its present values.

    ``bigint`` when every present value, trimmed, is a whole number within
    64 bits; else ``double`` when every one is a decimal numeral; else
    ``date`` when every one is a ``YYYY-MM-DD`` date; else ``string``.
    Missing values (null, empty, NaN, nan) are skipped; a column without
    present values is ``string``.
    """
    v = F.col("value")
    present = ~is_missing(v)
    counts = unpivot(df, columns).groupBy("column_name").agg(
        F.count_if(present).alias("present"),
        F.count_if(present & whole_number(v).isNull()).alias("not_long"),
        F.count_if(present & numeral(v).isNull()).alias("not_double"),
        F.count_if(present & try_date(F.trim(v)).isNull()).alias("not_date"),
    )
    inferred = (
        F.when(F.col("present") == 0, "string")
        .when(F.col("not_long") == 0, "bigint")
        .when(F.col("not_double") == 0, "double")
        .when(F.col("not_date") == 0, "date")
        .otherwise("string")
    )
    return counts.select("column_name", inferred.alias("inferred"))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values (null, empty, NaN, nan) per column, all rows counted."""
    columns = list(columns or df.columns)
    return unpivot(df, columns).groupBy("column_name").agg(
        F.count_if(is_missing(F.col("value"))).alias("nulls")
    )


def distinct_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct present values per column, as exact text.

    Spark first combines equal (column, value) pairs map-side, then counts
    per column; missing values count as null and are not counted.
    """
    columns = list(columns or df.columns)
    v = F.col("value")
    present: Column = F.when(~is_missing(v), v)
    return unpivot(df, columns).groupBy("column_name").agg(
        F.count_distinct(present).alias("distinct_values")
    )


def marker_profile(
    raw: DataFrame,
    measures: Sequence[str] = RAW_MEASURES,
    date_col: str = "obs_day",
    marker: float = MISSING_MARKER,
) -> DataFrame:
    """Per year and measure column: rows holding the missing-value marker.

    ``rows`` is the number of rows of the year; rows without a date form a
    null year.  Zero counts are kept.
    """
    dated = raw.select(year_text(export_date(date_col)).alias("year"), *measures)
    return unpivot(dated, measures, keep=("year",)).groupBy("year", "column_name").agg(
        F.count_if(is_marker(F.col("value"), marker)).alias("markers"),
        F.count(F.lit(1)).alias("rows"),
    )


def rows_per_year(prepared: DataFrame) -> DataFrame:
    """Prepared rows per non-null year, in year order."""
    return (
        prepared.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("year")
    )


def distinct_years(raw: DataFrame, date_col: str = "obs_day") -> DataFrame:
    """Exact number of distinct calendar years among present dates."""
    return raw.agg(F.count_distinct(F.year(try_date(date_col))).alias("years"))
