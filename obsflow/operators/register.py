"""The station register with its history, from attributes repeated on every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import try_date

ATTRIBUTES = ("region_code", "state_code", "station_name", "lat_deg", "lon_deg", "elevation_m")


def plain_text(c: str) -> Column:
    """The text in upper case without outer white space; null when nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")), F.lit(""))


def attribute_history(raw: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Periods in which a station's attribute had one value, and the rows dated in them.

    Rows are brought down to one per station and day first; only those are
    ordered.  Days without a value belong to the period before them.
    """
    rows = raw.where((F.col("station_id") != "") & try_date("obs_day").isNotNull())
    values = rows.select("index", "station_id", try_date("obs_day").alias("day"), *[plain_text(a).alias(a) for a in attributes])
    last = [F.max_by(a, F.when(F.col(a).isNotNull(), F.col("index"))).alias(a) for a in attributes]
    days = values.groupBy("station_id", "day").agg(F.count("*").alias("rows"), *last)
    each = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]))
    series = days.select("station_id", "day", "rows", each)
    order = Window.partitionBy("station_id", "attribute").orderBy("day")
    before = F.last("value", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("value").isNotNull() & ~F.col("value").eqNullSafe(before)
    numbered = series.withColumn("_start", starts.cast("int")).withColumn("_period", F.sum("_start").over(order))
    periods = numbered.where("_period > 0").groupBy("station_id", "attribute", "_period").agg(
        F.min_by("value", "day").alias("value"), F.min("day").alias("valid_from"), F.sum("rows").alias("readings")
    )
    following = F.lead("valid_from").over(Window.partitionBy("station_id", "attribute").orderBy("valid_from"))
    return periods.select("station_id", "attribute", "value", "valid_from", F.date_sub(following, 1).alias("valid_to"), "readings")


def yearly_stations(raw: DataFrame) -> DataFrame:
    """``year`` and ``stations``, a sketch of the set of stations with a dated row in it.

    A sketch is exact up to 4,096 stations, estimates more to within a few per
    cent, and has at most some 32 KB, however many rows a year has.
    """
    rows = raw.where((F.col("station_id") != "") & try_date("obs_day").isNotNull())
    return rows.groupBy(F.year(try_date("obs_day")).alias("year")).agg(F.theta_sketch_agg("station_id").alias("stations"))


def station_turnover(yearly: DataFrame) -> DataFrame:
    """Stations kept, lost and gained from each year to every later one.

    ``yearly`` comes from ``yearly_stations``.  Each year joins the pairs that it
    is part of, and the two sketches of a pair are intersected.
    """
    years = [r.year for r in yearly.select("year").distinct().collect()]
    pairs = F.filter(F.transform(F.lit(years).cast("array<int>"), lambda y: F.struct(
        F.least("year", y).alias("from_year"), F.greatest("year", y).alias("to_year")
    )), lambda p: p["from_year"] != p["to_year"])
    count = F.theta_sketch_estimate("stations")
    met = yearly.select("year", "stations", count.alias("n"), F.inline(pairs)).groupBy("from_year", "to_year").agg(
        F.theta_sketch_estimate(F.theta_intersection_agg("stations")).alias("kept"),
        F.max(F.when(F.col("year") == F.col("from_year"), F.col("n"))).alias("_before"),
        F.max(F.when(F.col("year") == F.col("to_year"), F.col("n"))).alias("_after"),
    )
    lost, gained = (F.greatest(F.col(n) - F.col("kept"), F.lit(0)) for n in ("_before", "_after"))
    return met.select("from_year", "to_year", "kept", lost.alias("lost"), gained.alias("gained"))
