"""A stored table of daily weather per station that grows with each arrival.

A batch of messages adds its observations to the store, and only the station
days in it are worked out again, together with what the store has for them.
Both tables are kept as runs per batch, so nothing is rewritten: of equal
observations the last one sent counts, and of a station day the newest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import numeral
from ..schema import LENIENT_FLOOR
from ..sinks.layout import balance_for_write
from ..sources.folders import new_run, newest_runs
from .observations import latest_observations

MEASURES = ("tmax", "tmin", "temp", "prcp", "stp", "gust")
OBSERVATIONS = (
    "station_code string, date date, hour string, seconds long, sent struct<timestamp: timestamp, partition: int, offset: long>, "
    + ", ".join(f"{m} double" for m in MEASURES) + ", year int"
)
DAYS = (
    "station_code string, date date, observations long, max_temp double, min_temp double, mean_temp double, "
    "rain double, mean_pressure double, max_gust double"
)


def daily_weather(obs: DataFrame) -> DataFrame:
    """One row per station and date from observations with measures as numbers."""
    return obs.groupBy("station_code", "date").agg(
        F.count("*").alias("observations"), F.max("tmax").alias("max_temp"), F.min("tmin").alias("min_temp"),
        F.avg("temp").alias("mean_temp"), F.sum("prcp").alias("rain"), F.avg("stp").alias("mean_pressure"), F.max("gust").alias("max_gust"),
    )


class DailyClimate:
    """The table under ``folder``; a new object on the same folder continues it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _runs(self, name: str, schema: str, without: str | None = None) -> DataFrame:
        folder = f"{self.folder}/{name}"
        paths = [path for batch, path in newest_runs(self.spark, folder, "batch", "run").items() if batch != without]
        schema = f"{schema}, batch string, run string"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*paths)

    def update(self, batch: str, messages: DataFrame) -> None:
        """Adds the messages of one batch.

        ``batch`` names it, such as the day of arrival.  A batch that is added
        again, for instance after a failure, replaces what it added before.
        """
        known = lambda m: F.when(numeral(m) > LENIENT_FLOOR, numeral(m)).alias(m)
        latest = latest_observations(messages, MEASURES)
        latest = latest.select("station_code", "date", "hour", "seconds", "sent", *map(known, MEASURES), F.year("date").alias("year"))
        path = f"{self.folder}/observations/batch={batch}/run={new_run()}"
        balance_for_write(latest, ["year"]).write.partitionBy("year").parquet(path)
        added = self.spark.read.schema(OBSERVATIONS).parquet(path)
        # The year comes first: earlier runs are read only in the years of this batch.
        touched = added.select("year", "station_code", "date").distinct()
        earlier = self._runs("observations", OBSERVATIONS, without=batch).join(touched, ["year", "station_code", "date"], "left_semi")
        both = added.unionByName(earlier.select(*added.columns))
        last = both.groupBy("station_code", "date", "hour").agg(F.max_by(F.struct(*MEASURES), "sent").alias("last"))
        daily_weather(last.select("station_code", "date", "last.*")).write.parquet(f"{self.folder}/days/batch={batch}/run={new_run()}")

    def table(self) -> DataFrame:
        """One row per station and date, from all batches so far."""
        days = self._runs("days", DAYS)
        values = [c for c in days.columns if c not in ("station_code", "date", "batch", "run")]
        newest = days.groupBy("station_code", "date").agg(F.max_by(F.struct(*values), "run").alias("row"))
        return newest.select("station_code", "date", "row.*")
