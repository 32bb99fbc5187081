"""Pressure readings compared with those of stations nearby.

Stations are paired first, through a grid of cubes around the globe.  Readings
then meet by area and period, and are sent only where a paired station lies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import DECIMAL_NUMERAL, numeral
from ..schema import LENIENT_FLOOR
from ..session import written
from .observations import latest_observations

EARTH_KM = 6371
MAX_KM = 100
MAX_HOURS = 3
MAX_DIFFERENCE = 10
# Exact for numerals of usual length, also when values are added.
EXACT = "decimal(30,12)"
SITE = ("station_code", "lat", "lon")
AREA = ("area_x", "area_y", "area_z")
# Larger areas and periods send fewer copies of a reading, but compare it with more that are not close.
AREA_WIDTHS = 2
PERIOD_WIDTHS = 4


def middle_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: ``low`` and ``high``, the two middle values (equal for an odd number).

    Equal values are counted first, so what is ordered grows with the number of
    different values, not of rows.
    """
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select(*keys, value, upto.alias("_upto"), F.sum("_n").over(group).alias("_all"))
    at = lambda place: F.min(F.when(F.col("_upto") > place, F.col(value)))
    return ranked.groupBy(*keys).agg(at(F.floor((F.col("_all") - 1) / 2)).alias("low"), at(F.floor(F.col("_all") / 2)).alias("high"))


def _point(lat: str, lon: str) -> list[Column]:
    """A place on the globe in km from its centre."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon) * EARTH_KM, F.cos(lat) * F.sin(lon) * EARTH_KM, F.sin(lat) * EARTH_KM]


def _distance() -> Column:
    """Km over the globe from the point ``x0`` to ``x2`` to the point ``y0`` to ``y2``."""
    straight = F.sqrt(sum(((F.col(f"x{i}") - F.col(f"y{i}")) ** 2 for i in range(3)), F.lit(0.0)))
    return 2 * EARTH_KM * F.asin(F.least(straight / (2 * EARTH_KM), F.lit(1.0)))


def near_sites(sites: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    """Pairs of places of different stations at most ``max_km`` apart, both ways.

    ``sites`` has ``station_code``, ``lat`` and ``lon``; the partner's columns
    begin with ``near_``.
    """
    placed = sites.select(*SITE, *[x.alias(f"x{i}") for i, x in enumerate(_point("lat", "lon"))])
    cell = lambda i: F.floor(F.col(f"x{i}") / max_km)
    # The straight way is shorter than the way round, so partners lie in the same or the next cubes.
    around = placed
    for i in range(3):
        around = around.withColumn(f"c{i}", F.explode(F.array(cell(i) - 1, cell(i), cell(i) + 1)))
    near = placed.select(
        *[F.col(c).alias(f"near_{c}") for c in SITE], *[F.col(f"x{i}").alias(f"y{i}") for i in range(3)], *[cell(i).alias(f"c{i}") for i in range(3)]
    )
    pairs = around.join(near, ["c0", "c1", "c2"]).where((F.col("station_code") != F.col("near_station_code")) & (_distance() <= max_km))
    return pairs.select(*SITE, *[f"near_{c}" for c in SITE])


def neighbour_outliers(
    messages: DataFrame, max_km: float = MAX_KM, max_hours: int = MAX_HOURS, max_difference: float = MAX_DIFFERENCE
) -> DataFrame:
    """Readings with neighbours, and whether none of these confirms them.

    Stations are compared by departures from their median pressure, since
    pressure falls with height.
    """
    exact = lambda c: F.when(F.trim(c).rlike(DECIMAL_NUMERAL), F.trim(c).try_cast(EXACT))
    obs = latest_observations(messages, ("stp", "latitude", "longitude"))
    readings = obs.select(
        "station_code", "date", "hour", "seconds", exact("stp").alias("stp"), numeral("latitude").alias("lat"), numeral("longitude").alias("lon")
    ).where((F.col("stp") > LENIENT_FLOOR) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    readings = written(readings, "pressure-readings")
    middle = written(middle_values(readings, ["station_code"], "stp"), "median-pressures")
    # Twice the departure, which needs no division and so stays exact.
    departures = readings.join(middle, "station_code").select(
        *SITE, "date", "hour", "seconds", "stp", (F.col("stp") * 2 - F.col("low") - F.col("high")).alias("departure")
    )
    pairs = written(near_sites(readings.select(*SITE).distinct(), max_km), "near-stations")
    met = _meetings(departures, pairs, max_km, max_hours * 3600)
    # A reading meets all others in one area and period, so these keys need no further shuffle.
    found = met.groupBy(*AREA, "period", "station_code", "date", "hour", "stp").agg(
        (F.count_if(~F.col("moved") & F.col("first")) + F.count_distinct(F.when(F.col("moved"), F.col("near_station_code")))).alias("stations"),
        F.min("difference").alias("least"),
    )
    return found.select(
        "station_code", "date", "hour", F.col("stp").cast("double").alias("stp"), "stations",
        (F.col("least") / 2).cast("double").alias("least_difference"), (F.col("least") > 2 * max_difference).alias("outlier"),
    )


def _meetings(departures: DataFrame, pairs: DataFrame, max_km: float, width: int) -> DataFrame:
    """Each reading with each one of a near station at most ``width`` seconds away, and their ``difference``.

    A reading stays in its own area, a cube, and period.  It is also sent once to
    every area with a near station, however many there are, and to the next
    period if that is close.  So that few stations need a list to be counted,
    ``first`` marks the first meeting with each station that has not ``moved``.
    """
    area = lambda lat, lon: [F.floor(x / (AREA_WIDTHS * max_km)).alias(c) for c, x in zip(AREA, _point(lat, lon))]
    point = lambda name: [x.alias(f"{name}{i}") for i, x in enumerate(_point("lat", "lon"))]
    period = lambda seconds: F.floor(seconds / (PERIOD_WIDTHS * width))
    seconds, meeting = F.col("seconds"), [*AREA, "period"]
    own = departures.select(
        *area("lat", "lon"), period(seconds).alias("period"), "station_code", "date", "hour", "seconds", "stp", "departure", *point("x")
    )
    reached = pairs.select(*SITE, *area("near_lat", "near_lon")).distinct()
    periods = F.explode(F.sequence(period(seconds - width), period(seconds + width))).alias("period")
    sent = departures.join(reached, list(SITE)).select(
        *AREA, periods, *[F.col(c).alias(f"near_{c}") for c in ("station_code", "seconds", "departure")], "lat", "lon"
    )
    station, place = Window.partitionBy(*meeting, "near_station_code"), F.struct("lat", "lon")
    # Dealt out as the join needs it, so that the windows need no shuffle of their own.
    sent = sent.repartition(*meeting).select(
        *meeting, "near_station_code", "near_seconds", "near_departure", *point("y"),
        F.lag("near_seconds").over(station.orderBy("near_seconds")).alias("before"),
        (F.min(place).over(station) != F.max(place).over(station)).alias("moved"),
    )
    close = F.abs(F.col("near_seconds") - seconds) <= width
    met = own.join(sent, meeting).where(close & (F.col("station_code") != F.col("near_station_code")) & (_distance() <= max_km))
    return met.select(
        *meeting, "station_code", "date", "hour", "stp", "near_station_code", "moved",
        (F.col("before").isNull() | (F.col("before") < seconds - width)).alias("first"),
        F.abs(F.col("near_departure") - F.col("departure")).alias("difference"),
    )
