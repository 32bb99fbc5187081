"""Storm alerts: pressure that fell fast at a station.

Every reading plays two parts: the later reading of the pair that ends at its
time, and the earlier one of the pair that ends three hours later.  Grouping
by station and end of the pair brings both together without a join, so the
same operator runs on a table and, with one row of state per pair, on a stream
whose readings arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import try_date
from ..functions.numbers import DECIMAL_NUMERAL
from .observations import CLOCK_TIME, parse_observations, topic_messages

HOURS = 3
MIN_FALL = 6
# Pressures are compared exactly, as decimals.
PRESSURE = "decimal(38,15)"


def pressure_changes(messages: DataFrame, hours: int = HOURS) -> DataFrame:
    """Per station and time: the pressure then and ``hours`` earlier.

    Of repeated readings of one time, the last sent counts.  ``readings`` is
    the number of messages that the row rests on.
    """
    sent = ("timestamp", "partition", "offset")
    obs = parse_observations(topic_messages(messages), ("station_code", "date", "hour", "stp"), keep=sent)
    obs = obs.where((F.col("station_code") != "") & F.col("hour").rlike(CLOCK_TIME) & try_date("date").isNotNull())
    minutes = F.substring("hour", 1, 2).cast("int") * 60 + F.substring("hour", 4, 2).cast("int")
    seconds = F.unix_date(try_date("date")).cast("long") * 86_400 + minutes * 60
    text = F.trim("stp")
    pressure = F.when(text.rlike(DECIMAL_NUMERAL), text.try_cast(PRESSURE))
    parts = F.array(
        F.struct(seconds.alias("ends"), F.lit(True).alias("later")),
        F.struct((seconds + hours * 3600).alias("ends"), F.lit(False).alias("later")),
    )
    readings = obs.select(
        "station_code", F.when(pressure > -1000, pressure).alias("p"), F.struct(*sent).alias("sent"), F.inline(parts)
    )
    last = lambda part: F.max_by("p", F.when(part, F.col("sent")))
    pairs = readings.groupBy("station_code", F.timestamp_seconds("ends").alias("observed_at")).agg(
        last(F.col("later")).alias("stp"), last(~F.col("later")).alias("earlier_stp"), F.count("*").alias("readings")
    )
    return pairs.withColumn("fall", F.col("earlier_stp") - F.col("stp"))


def alerts_and_corrections(changes: DataFrame, min_fall: float = MIN_FALL) -> DataFrame:
    """Alerts, and rows that may withdraw an earlier one (``is_alert`` false).

    An alert rests on two readings, so only a row with more can take one back.
    """
    is_alert = F.coalesce(F.col("fall") > min_fall, F.lit(False))
    doubles = [F.col(c).cast("double").alias(c) for c in ("stp", "earlier_stp", "fall")]
    rows = changes.where(is_alert | (F.col("readings") > 2))
    return rows.select("station_code", "observed_at", *doubles, is_alert.alias("is_alert"))
