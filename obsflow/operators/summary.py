"""Per-group statistics of observations.

All aggregates here are algebraic or sketch-based, so Spark combines them
map-side before the shuffle: a group holding a third of all rows costs one
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.once import select_once
from ..schema import LENIENT_FLOOR, STRICT_FLOOR, SUMMARY_MEASURES
from .observations import lowest_measure, valid_rows

# Relative standard deviation of the station-count estimate.
STATION_RSD = 0.05


def distinct_stations(exact: bool, streaming: bool, col: str = "station_code") -> Column:
    """Distinct non-null station codes, estimated (HyperLogLog++) or exact.

    Streams cannot run ``count(DISTINCT)``; their exact count is the size of
    the group's code set, which stays bounded by the number of stations.
    """
    if not exact:
        return F.approx_count_distinct(col, STATION_RSD)
    if streaming:
        return F.size(F.collect_set(col)).cast("long")
    return F.count_distinct(col)


def _group(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str], fn) -> DataFrame:
    return df.groupBy(*keys).agg(*[fn(F.col(c)).alias(alias) for alias, c in cols.items()])


def group_avg(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """Mean of each column per group; ``cols`` maps output name to column."""
    return _group(df, keys, cols, F.avg)


def group_max(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """Maximum of each column per group (compare numbers, not their text)."""
    return _group(df, keys, cols, F.max)


def group_min(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """Minimum of each column per group (compare numbers, not their text)."""
    return _group(df, keys, cols, F.min)


def group_approx_distinct(
    df: DataFrame, keys: Sequence[str], cols: Mapping[str, str], rsd: float = STATION_RSD
) -> DataFrame:
    """Estimated distinct non-null values of each column per group."""
    return _group(df, keys, cols, lambda c: F.approx_count_distinct(c, rsd))


def summary_aggregates() -> list[Column]:
    """Mean pressure, pressure range, mean humidity and temperature range."""
    return [
        F.avg("stp").alias("Avg_atm_p"),
        F.max("smax").alias("Max_air_p"),
        F.min("smin").alias("Min_air_p"),
        F.avg("hmdy").alias("Avg_Humidity"),
        F.max("tmax").alias("Max_temp"),
        F.min("tmin").alias("Min_temp"),
    ]


def state_year_summary(
    obs: DataFrame,
    floor: float = STRICT_FLOOR,
    exact: bool = False,
    keys: Sequence[str] = ("year", "state"),
    report_keys: Sequence[str] = ("state", "year"),
) -> DataFrame:
    """Validity filter, then pressure, humidity, temperature and station
    statistics per group, in one aggregation.

    ``obs`` holds the group keys, ``station_code`` and the six summary
    measures as text.  A null key is a group of its own.
    """
    valid = valid_rows(obs.select(*keys, "station_code", *SUMMARY_MEASURES), floor)
    out = valid.groupBy(*keys).agg(
        *summary_aggregates(),
        distinct_stations(exact, obs.isStreaming).alias("No_Station"),
    )
    return out.select(*report_keys, *[c for c in out.columns if c not in keys])


def station_year_summary(obs: DataFrame, floor: float = STRICT_FLOOR) -> DataFrame:
    """The summary per station code and year, with the number of valid rows."""
    valid = valid_rows(obs.select("station_code", "year", *SUMMARY_MEASURES), floor)
    return valid.groupBy("station_code", "year").agg(
        *summary_aggregates(), F.count(F.lit(1)).alias("rows")
    )


def station_count_estimate(obs: DataFrame, rsd: float = STATION_RSD) -> DataFrame:
    """Estimated distinct station codes per year and state, all rows."""
    return obs.groupBy("year", "state").agg(
        F.approx_count_distinct("station_code", rsd).alias("No_Station")
    )


def records_per_year(obs: DataFrame) -> DataFrame:
    """Per year, the rows whose date is not null (an empty date counts).

    Unparseable messages form a null year with 0 records; it is kept.
    """
    return obs.groupBy("year").agg(F.count("date").alias("No_Records"))


def filter_drop_counts(
    obs: DataFrame,
    strict: float = STRICT_FLOOR,
    lenient: float = LENIENT_FLOOR,
) -> DataFrame:
    """Per state and year: all rows and those kept by each validity floor.

    A row passes a floor when its smallest measure does, so the measures are
    converted once for both.
    """
    lowest = select_once(obs, ("state", "year"), {"_lowest": lowest_measure()})
    return lowest.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lowest") > strict).alias("kept_strict"),
        F.count_if(F.col("_lowest") > lenient).alias("kept_lenient"),
    )


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text, for sinks that show or send strings."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
