"""Batch jobs over the archived topic messages (``weather_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import parse_fields
from ..operators import climate, neighbours, summary, topic_audit
from ..operators.daily_climate import DailyClimate
from ..operators.observations import (
    DAY_SECONDS,
    parse_observations,
    topic_messages,
    typed_measures,
    valid_rows,
)
from ..schema import (
    LENIENT_FLOOR,
    MEASURES,
    OBS_FIELDS,
    OBS_TOPIC,
    STRICT_FLOOR,
    SUMMARY_MEASURES,
)
from ..session import run_folder
from ..sinks.topics import write_quarantine
from ..sources.tables import read_table
from ..sources.topics import Topic, read_offset_range

MESSAGES = "weather_messages"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """All archived messages of both topics."""
    return read_table(spark, folder, MESSAGES)


def observations(spark: SparkSession, folder: str, fields=OBS_FIELDS,
                 keep=("partition", "offset")) -> DataFrame:
    """Parsed ``weather_obs`` messages: ``keep`` columns and ``fields``."""
    return parse_observations(topic_messages(messages(spark, folder)), fields, keep)


def typed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather_obs message with its 17 measures as doubles."""
    keys = ("date", "hour", "state", "station_code", "year")
    obs = observations(spark, folder, (*keys, *MEASURES))
    return typed_measures(obs.select("partition", "offset", *keys, *MEASURES))


def _valid(spark: SparkSession, folder: str, floor: float) -> DataFrame:
    keys = ("state", "year", "station_code")
    obs = observations(spark, folder, (*keys, *SUMMARY_MEASURES))
    return valid_rows(obs, floor).select("partition", "offset", *keys, *SUMMARY_MEASURES)


def valid_rows_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose six summary measures all exceed -1."""
    return _valid(spark, folder, STRICT_FLOOR)


def valid_rows_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose six summary measures all exceed -1000."""
    return _valid(spark, folder, LENIENT_FLOOR)


def _summary_input(spark: SparkSession, folder: str) -> DataFrame:
    return observations(spark, folder, ("state", "year", "station_code", *SUMMARY_MEASURES), keep=())


def state_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship summary per state and year, floor -1, estimated stations."""
    return summary.state_year_summary(_summary_input(spark, folder), STRICT_FLOOR, exact=False)


def state_year_summary_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship summary with an exact distinct station count."""
    return summary.state_year_summary(_summary_input(spark, folder), STRICT_FLOOR, exact=True)


def state_year_summary_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's summary at floor -1000, exact station count."""
    return summary.state_year_summary(_summary_input(spark, folder), LENIENT_FLOOR, exact=True)


def station_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship summary per station code and year, floor -1."""
    obs = observations(spark, folder, ("station_code", "year", *SUMMARY_MEASURES), keep=())
    return summary.station_year_summary(obs, STRICT_FLOOR)


def records_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with a non-null date per year."""
    return summary.records_per_year(observations(spark, folder, ("date", "year"), keep=()))


def station_count_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct stations per year and state, no validity filter."""
    obs = observations(spark, folder, ("year", "state", "station_code"), keep=())
    return summary.station_count_estimate(obs)


def filter_drop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per state and year, and those kept at floors -1 and -1000."""
    obs = observations(spark, folder, ("state", "year", *SUMMARY_MEASURES), keep=())
    return summary.filter_drop_counts(obs)


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of every topic with its 27 payload fields as text."""
    position = ("topic", "partition", "offset")
    return parse_fields(messages(spark, folder), topic_audit.payload_text(), OBS_FIELDS, keep=position)


def partition_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic partition."""
    return topic_audit.partition_message_counts(messages(spark, folder))


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count, offset range and arrival span per topic partition."""
    return topic_audit.partition_inventory(messages(spark, folder))


def count_partition_messages(spark: SparkSession, folder: str, partition: int = 8) -> DataFrame:
    """Running message count of one weather_obs partition, in offset order."""
    m = topic_messages(messages(spark, folder)).where(F.col("partition") == partition)
    return topic_audit.running_message_count(m).select("offset", "n")


def resent_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once per weather_obs partition."""
    return topic_audit.resent_payloads(topic_messages(messages(spark, folder)))


def resend_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How late re-sent weather_obs payloads arrived, per partition."""
    return topic_audit.resend_delays(topic_messages(messages(spark, folder)))


def routing_check(spark: SparkSession, folder: str) -> DataFrame:
    """weather_obs messages outside their year's partition, or unroutable."""
    return topic_audit.routing_check(observations(spark, folder, ("year",)))


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload gives no observation; written to a quarantine
    table and returned from it."""
    bad = topic_audit.malformed_messages(messages(spark, folder))
    out = run_folder(spark, "quarantine")
    write_quarantine(bad, out)
    return spark.read.parquet(out).select("topic", "partition", "offset", "reason")


def topic_offset_range(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of weather_obs partition 0, offsets [0, 100)."""
    topic = Topic(OBS_TOPIC, path=f"{folder.rstrip('/')}/{MESSAGES}.parquet")
    return read_offset_range(spark, topic, 0, 0, 100).select("offset", "key", "value", "timestamp")


def heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Three or more hot days in a row, per state."""
    return climate.heat_waves(observations(spark, folder, ("state", "date", "tmax"), keep=()))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How far messages of a partition and year arrive after the first one."""
    return topic_audit.late_arrivals(observations(spark, folder, ("year",), keep=("partition", "timestamp")))


def maintain_daily_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather per station, brought up to date after each day of arrivals."""
    sent = messages(spark, folder)
    daily = DailyClimate(spark, run_folder(spark, "daily-climate"))
    day = F.floor(F.unix_seconds("timestamp") / DAY_SECONDS).alias("day")
    for number in sorted(row.day for row in sent.select(day).distinct().collect()):
        start, end = (F.timestamp_seconds(F.lit((number + i) * DAY_SECONDS)) for i in (0, 1))
        daily.update(str(number), sent.where((F.col("timestamp") >= start) & (F.col("timestamp") < end)))
    return daily.table()


def neighbour_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure readings that no station within 100 km confirms."""
    return neighbours.neighbour_outliers(messages(spark, folder))
