"""Temperature and rain over years, months, days and hours."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import try_date
from ..functions.numbers import is_marker, numeral
from ..schema import LENIENT_FLOOR
from ..session import written

# Values that a quantile sketch keeps, about: ranks are off by 0.3% at most.
SKETCH_SIZE = 1600
QUANTILES = (5, 25, 50, 75, 95)
RETURN_YEARS = (10, 50, 100)
EULER = 0.5772156649
# Share of a state's days that a hot day is hotter than, and days of a wave.
HOT_SHARE = 0.9
WAVE_DAYS = 3
# What a temperature is predicted from, in the order in which effects are learned.
EFFECTS = ("_month", "_hour", "station_id")
# Readings that an effect needs before it counts half.
CAUTION = 2


def known_temperature(col: str = "air_temp_c") -> Column:
    """The temperature of a raw row; null for junk and the missing-value marker."""
    return F.when(~is_marker(col), numeral(col))


def monthly_temperature_anomalies(raw: DataFrame) -> DataFrame:
    """Per station and month: mean temperature against the station's normal.

    Of rows repeated for one station, day and time, the last one counts.  The
    normal is the mean of the station's monthly means over all years that
    have this calendar month.
    """
    slot = ["station_id", "obs_day", "obs_time_utc"]
    timed = raw.where((F.col("station_id") != "") & (F.col("obs_time_utc") != "") & try_date("obs_day").isNotNull())
    last = timed.groupBy(*slot).agg(F.max_by(known_temperature(), "index").alias("_t"))
    months = (
        last.select("station_id", F.substring("obs_day", 1, 7).alias("month"), "_t")
        .where(F.col("_t").isNotNull())
        .groupBy("station_id", "month").agg(F.count("*").alias("readings"), F.avg("_t").alias("mean_temp"))
    )
    # One row per year in each window.
    same_month = Window.partitionBy("station_id", F.substring("month", 6, 2))
    normal = F.avg("mean_temp").over(same_month)
    return months.select(
        "*", normal.alias("normal_temp"), F.count("*").over(same_month).alias("normal_years"),
        (F.col("mean_temp") - normal).alias("anomaly"),
    )


def monthly_temperatures(raw: DataFrame) -> DataFrame:
    """A quantile sketch of each state's temperatures in each month.

    Sketches can be stored and merged, so longer periods need no readings.
    """
    readings = raw.select("state_code", try_date("obs_day").alias("day"), F.substring("obs_day", 1, 7).alias("month"), numeral("air_temp_c").alias("t"))
    readings = readings.where(F.col("day").isNotNull() & (F.col("t") > LENIENT_FLOOR))
    return readings.groupBy("state_code", "month").agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("t", SKETCH_SIZE).alias("sketch")
    )


def temperature_quantiles(months: DataFrame, shares: Sequence[int] = QUANTILES) -> DataFrame:
    """Temperatures below which ``shares`` percent of the readings lie, from monthly sketches.

    One row per state and month, year and the whole time (``all``).  Each value
    is a reading, a fraction of a percentage point of rank off at most.
    """
    periods = F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all"))).alias("period")
    merged = months.select("state_code", "readings", "sketch", periods).groupBy("state_code", "period").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    at = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share / 100)).alias(f"p{share:02}")
    return merged.select("state_code", "period", "readings", *map(at, shares))


def rain_return_levels(raw: DataFrame, years: Sequence[int] = RETURN_YEARS) -> DataFrame:
    """Daily rain that a station must expect once in so many years.

    A Gumbel distribution is fitted to the wettest day of each year by its mean
    and standard deviation.  Of repeated rows of one time, the last one counts.
    """
    slot = ["station_id", "obs_day", "obs_time_utc"]
    timed = raw.where((F.col("station_id") != "") & (F.col("obs_time_utc") != "") & try_date("obs_day").isNotNull())
    last = timed.groupBy(*slot).agg(F.max_by(numeral("precip_mm"), "index").alias("rain"))
    days = last.where("rain >= 0").groupBy("station_id", "obs_day").agg(F.sum("rain").alias("rain"))
    wettest = days.groupBy("station_id", F.substring("obs_day", 1, 4).alias("year")).agg(F.max("rain").alias("rain"))
    fitted = wettest.groupBy("station_id").agg(
        F.count("*").alias("years"), F.avg("rain").alias("mean_max"), F.stddev_samp("rain").alias("_s")
    ).where("years >= 2")
    scale = F.col("_s") * math.sqrt(6) / math.pi
    level = lambda t: (F.col("mean_max") - scale * (EULER + math.log(-math.log(1 - 1 / t)))).alias(f"level_{t}")
    return fitted.select("station_id", "years", "mean_max", *map(level, years))


def heat_waves(obs: DataFrame) -> DataFrame:
    """Runs of at least three days hotter than nine tenths of the state's days.

    ``obs`` holds the texts ``state``, ``date`` and ``tmax``.  Only the daily
    maxima are ordered, one row per state and day.
    """
    readings = obs.select("state", try_date("date").alias("day"), numeral("tmax").alias("t"))
    days = readings.where((F.col("state") != "") & F.col("day").isNotNull() & (F.col("t") > -1000))
    days = days.groupBy("state", "day").agg(F.max("t").alias("t"))
    rank = F.cume_dist().over(Window.partitionBy("state").orderBy("t"))
    ranked = days.select("*", F.when(rank >= HOT_SHARE, F.col("t")).alias("_top"))
    limits = ranked.select("*", F.min("_top").over(Window.partitionBy("state")).alias("threshold"))
    hot = limits.where(F.col("t") > F.col("threshold"))
    # Days in a row keep the same distance to their row number.
    number = F.row_number().over(Window.partitionBy("state").orderBy("day"))
    runs = hot.withColumn("_run", F.date_sub("day", number)).groupBy("state", "threshold", "_run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count("*").alias("days"), F.max("t").alias("peak_temp"),
    )
    return runs.where(F.col("days") >= WAVE_DAYS).select("state", "first_day", "last_day", "days", "peak_temp", "threshold")


def predict_temperature(raw: DataFrame, first_day: str, effects: Sequence[str] = EFFECTS) -> DataFrame:
    """``index`` and ``predicted_temp`` of every row from ``first_day`` on.

    Learned from earlier rows alone: the mean temperature, plus what the
    calendar month, the hour and the station add to it on average.  An effect
    with few readings counts less, and a new station adds nothing.  No measure
    of the predicted row is used.  Without any earlier temperature the
    prediction is 0.
    """
    clock = F.when(F.col("obs_time_utc").rlike("^[0-9]{2}:[0-9]{2}$"), F.substring("obs_time_utc", 1, 2))
    rows = raw.select(
        "index", F.coalesce("station_id", F.lit("")).alias("station_id"), try_date("obs_day").alias("_day"),
        F.substring("obs_day", 6, 2).alias("_month"), F.coalesce(clock, F.lit("")).alias("_hour"), known_temperature().alias("_t"),
    )
    start = F.lit(first_day).cast("date")
    earlier = rows.where((F.col("_day") < start) & F.col("_t").isNotNull())
    known = written(earlier.groupBy(*effects).agg(F.sum("_t").alias("_sum"), F.count("*").alias("_n")), "temperatures")
    mean = F.lit(known.agg(F.sum("_sum") / F.sum("_n")).first()[0] or 0.0)
    known = known.withColumn("_mean", mean)
    out = rows.where(F.col("_day") >= start).select("index", *effects, mean.alias("_mean"))
    for effect in effects:
        rest = F.sum(F.col("_sum") - F.col("_n") * F.col("_mean"))
        added = known.groupBy(effect).agg((rest / (F.sum("_n") + CAUTION)).alias("_added"))
        total = F.col("_mean") + F.coalesce("_added", F.lit(0.0))
        known = known.join(added, effect).withColumn("_mean", total).drop("_added")
        out = out.join(added, effect, "left").withColumn("_mean", total).drop("_added")
    return out.select("index", F.col("_mean").alias("predicted_temp"))
