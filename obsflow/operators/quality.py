"""Data-quality reports on prepared observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import MEASURES

# An observation time written HH:MM.
CLOCK_TIME = r"^[0-9]{2}:[0-9]{2}$"


def duplicate_station_hours(prepared: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Station, date and time slots reported more than once with different
    readings.

    Verbatim repeats of a line are copies, not conflicts: a slot is listed
    when its rows carry at least two distinct tuples of measure texts
    (null being a value).  Rows without station code, date or time are
    not slots.  A slot holds the rows of one reading time, so no group can
    grow with the data.
    """
    keys = ("station_code", "date", "hour")
    slots = prepared.where(
        F.col("station_code").isNotNull() & F.col("date").isNotNull() & F.col("hour").isNotNull()
    )
    out = slots.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in measures])).alias("distinct_readings"),
    )
    return out.where(F.col("distinct_readings") > 1)


def station_year_coverage(prepared: DataFrame) -> DataFrame:
    """Per station and year: distinct clock hours with at least one row,
    the hours of the calendar year, and their ratio.

    A station reporting every minute counts each hour once.  Rows without a
    station code, date or ``HH:MM`` time are not counted.
    """
    timed = prepared.where(
        F.col("station_code").isNotNull()
        & F.col("year").isNotNull()
        & F.col("hour").rlike(CLOCK_TIME)
    ).select(
        "station_code",
        "year",
        F.concat_ws(" ", F.col("date").cast("string"), F.substring("hour", 1, 2)).alias("_slot"),
    )
    counts = timed.groupBy("station_code", "year").agg(
        F.count_distinct("_slot").alias("observed_hours")
    )
    y = F.col("year").cast("int")
    hours = (F.datediff(F.make_date(y + 1, F.lit(1), F.lit(1)), F.make_date(y, F.lit(1), F.lit(1))) * 24)
    return counts.select(
        "station_code",
        "year",
        "observed_hours",
        hours.cast("long").alias("hours_in_year"),
        (F.col("observed_hours") / hours).alias("coverage"),
    )


# Station attributes that should not change between rows of one station.
STATION_ATTRIBUTES = ("station", "state", "region", "latitude", "longitude", "height")


def station_attribute_conflicts(
    prepared: DataFrame, attributes: Sequence[str] = STATION_ATTRIBUTES
) -> DataFrame:
    """Station codes whose name, state, region or position differ between
    rows, with the number of distinct present texts of each attribute.

    Texts compare exactly, so a lower-cased name or one with a trailing
    space counts as different.  Rows without a station code are left out.
    """
    counts = prepared.where(F.col("station_code").isNotNull()).groupBy("station_code").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(c).alias(f"{c}_values") for c in attributes],
    )
    conflict = None
    for c in attributes:
        test = F.col(f"{c}_values") > 1
        conflict = test if conflict is None else conflict | test
    return counts.where(conflict)
