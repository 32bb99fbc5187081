"""Gaps in the export filled with each station's last known values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import try_date
from ..functions.numbers import is_marker, numeral
from ..schema import RAW_MEASURES
from ..session import written
from .observations import CLOCK_TIME, DAY_SECONDS

# Amounts per hour say nothing about later hours.
AMOUNTS = ("precip_mm", "radiation_kj_m2")


def last_known_readings(raw: DataFrame, amounts: Sequence[str] = AMOUNTS) -> DataFrame:
    """Rows with measures as numbers, missing ones taken from the station's past.

    A station can hold more rows than a task should order, so rows are ordered
    within days.  What a day begins with comes from a small table of the last
    values of each station and day.
    """
    minutes = F.substring("obs_time_utc", 1, 2).cast("int") * 60 + F.substring("obs_time_utc", 4, 2).cast("int")
    timed = raw.where((F.col("station_id") != "") & try_date("obs_day").isNotNull() & F.col("obs_time_utc").rlike(CLOCK_TIME))
    rows = written(timed.select(
        "index", "station_id", try_date("obs_day").alias("day"),
        (F.unix_date(try_date("obs_day")).cast("long") * DAY_SECONDS + minutes * 60).alias("seconds"),
        *[F.when(~is_marker(m), numeral(m)).alias(m) for m in RAW_MEASURES],
    ), "numeric-readings")
    filled = [m for m in RAW_MEASURES if m not in amounts]
    reading = lambda m: F.when(F.col(m).isNotNull(), F.struct(F.col(m).alias("value"), "seconds"))
    order = F.struct("seconds", "index")
    ends = rows.groupBy("station_id", "day").agg(
        *[F.max_by(reading(m), F.when(F.col(m).isNotNull(), order)).alias(f"{m}_before") for m in filled]
    )
    earlier = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    begins = ends.select("station_id", "day", *[F.last(f"{m}_before", ignorenulls=True).over(earlier).alias(f"{m}_before") for m in filled])
    so_far = Window.partitionBy("station_id", "day").orderBy("seconds", "index")
    known = rows.select("*", *[F.last(reading(m), ignorenulls=True).over(so_far).alias(f"{m}_last") for m in filled])
    both = known.join(begins, ["station_id", "day"]).select(
        "index", "seconds", *RAW_MEASURES, *[F.coalesce(f"{m}_last", f"{m}_before").alias(f"{m}_last") for m in filled]
    )
    # The time of each value that was filled in, and null for the others.
    times = F.array_compact(F.array(*[F.when(F.col(m).isNull(), F.col(f"{m}_last.seconds")) for m in filled]))
    return both.select(
        "index", *[F.col(f"{m}_last.value").alias(m) if m in filled else F.col(m) for m in RAW_MEASURES],
        F.size(times).alias("filled"), ((F.col("seconds") - F.array_min(times)) / 3600).alias("oldest_hours"),
    )
