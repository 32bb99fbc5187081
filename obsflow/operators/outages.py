"""Silent times of stations, from runs of observations.

In a run, an observation follows the last within a day.  Runs of any two sets of
observations merge into the runs of both, in any order and however often, so a
few rows per station are all that a watch over the network has to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .observations import DAY_SECONDS, timed_observations

RUNS = "station_code string, first long, last long"


def observed_days(messages: DataFrame) -> DataFrame:
    """A run for each station and date with observations, times in seconds since 1970."""
    obs = timed_observations(messages, keep=())
    return obs.groupBy("station_code", "date").agg(F.min("seconds").alias("first"), F.max("seconds").alias("last")).drop("date")


def merge_runs(runs: DataFrame, max_silence: int = DAY_SECONDS) -> DataFrame:
    """Runs that overlap or follow each other within ``max_silence`` seconds, as one."""
    order = Window.partitionBy("station_code").orderBy("first", "last")
    seen = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= seen + max_silence, 0).otherwise(1)
    numbered = runs.withColumn("_new", starts).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("station_code", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def outages(runs: DataFrame) -> DataFrame:
    """The silent times between merged runs: ``last_seen`` and ``back_at``."""
    back = F.lead("first").over(Window.partitionBy("station_code").orderBy("first"))
    found = runs.select("station_code", F.col("last").alias("last_seen"), back.alias("back_at")).where("back_at IS NOT NULL")
    return found.select("station_code", *[F.timestamp_seconds(c).alias(c) for c in ("last_seen", "back_at")])


def changed_outages(before: DataFrame, after: DataFrame) -> DataFrame:
    """New and changed outages; ``back_at`` is null for those that are withdrawn."""
    key = ["station_code", "last_seen"]
    both = after.join(before.withColumnRenamed("back_at", "_was"), key, "full")
    return both.where(~F.col("back_at").eqNullSafe(F.col("_was"))).drop("_was")
