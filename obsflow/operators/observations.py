"""From topic messages to typed and validated observations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import try_date
from ..functions.json import parse_fields
from ..functions.numbers import numeral, whole_number
from ..functions.once import select_once
from ..functions.text import decode_bytes
from ..schema import (
    MEASURES,
    OBS_FIELDS,
    OBS_TOPIC,
    PARTITION_MODULUS,
    SUMMARY_MEASURES,
)

# Clock times that an observation can have.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
DAY_SECONDS = 86_400
# What orders repeated observations.
SENT = ("timestamp", "partition", "offset")


def topic_messages(messages: DataFrame, topic: str = OBS_TOPIC) -> DataFrame:
    """Messages of one topic."""
    return messages.where(F.col("topic") == topic)


def parse_observations(
    messages: DataFrame,
    fields: Sequence[str] = OBS_FIELDS,
    keep: Sequence[str] = ("partition", "offset"),
    charset: str = "UTF-8",
) -> DataFrame:
    """One row per message: ``keep`` columns and the named payload fields.

    Pass only the fields a job needs; the payload is parsed once either way.
    """
    return parse_fields(messages, decode_bytes("value", charset), fields, keep)


def timed_observations(messages: DataFrame, fields: Sequence[str] = (), keep: Sequence[str] = SENT) -> DataFrame:
    """Observations with a station code, a real date and a clock time.

    Gives ``keep``, ``station_code``, ``date``, ``hour``, ``seconds`` (the time
    in UTC since 1970) and the named payload fields.
    """
    key = ("station_code", "date", "hour")
    obs = parse_observations(topic_messages(messages), (*key, *fields), keep=keep)
    day = try_date("date")
    obs = obs.where((F.col("station_code") != "") & F.col("hour").rlike(CLOCK_TIME) & day.isNotNull())
    minutes = F.substring("hour", 1, 2).cast("int") * 60 + F.substring("hour", 4, 2).cast("int")
    seconds = F.unix_date(day).cast("long") * DAY_SECONDS + minutes * 60
    return obs.select(*keep, "station_code", day.alias("date"), "hour", seconds.alias("seconds"), *fields)


def latest_observations(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One observation per station, date and hour: the last one sent, with ``sent``."""
    obs = timed_observations(messages, fields).withColumn("sent", F.struct(*SENT))
    key = ("station_code", "date", "hour", "seconds")
    return obs.groupBy(*key).agg(F.max_by(F.struct("sent", *fields), "sent").alias("last")).select(*key, "last.*")


def typed_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Measures converted to doubles; other columns unchanged."""
    todo = set(measures)
    return df.select(*[numeral(c).alias(c) if c in todo else F.col(c) for c in df.columns])


def lowest_measure(measures: Sequence[str] = SUMMARY_MEASURES) -> Column:
    """The smallest of the text measures; minus infinity when one is no number."""
    return F.least(*[F.coalesce(numeral(c), F.lit(float("-inf"))) for c in measures])


def valid_rows(
    df: DataFrame, floor: float, measures: Sequence[str] = SUMMARY_MEASURES
) -> DataFrame:
    """Rows whose measures are all numbers above ``floor``, measures as doubles.

    The measures are converted once and both the test and the output use
    the converted columns.
    """
    todo = set(measures)
    keep = [c for c in df.columns if c not in todo]
    typed = select_once(df, keep, {c: numeral(c) for c in measures}).select(*df.columns)
    cond = reduce(lambda a, b: a & b, [F.col(c) > F.lit(floor) for c in measures])
    return typed.where(cond)


def route_partition(year: Column, modulus: int = PARTITION_MODULUS) -> Column:
    """The topic partition of a year: year mod ``modulus``; null if not whole."""
    return F.pmod(whole_number(year), F.lit(modulus)).cast("int")
