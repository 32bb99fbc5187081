"""One clean observation table from the export, the yearly files and the topic.

A row is usable with a real date, a clock time and a station code.  Of rows
that share these three, the one from the highest source counts, and within a
source the last one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import try_date
from ..functions.numbers import is_marker, numeral
from ..functions.once import select_once
from ..schema import EXPORT_FIELDS, MEASURES, RAW_COLUMNS, RAW_INDEX
from .csv_lines import parse_lines
from .observations import CLOCK_TIME, parse_observations, topic_messages

KEY = ("station_code", "date", "hour")
TEXTS = tuple(f for f in EXPORT_FIELDS if f not in (*KEY, *MEASURES))
# Where a row stands in its source; parts that a source lacks are null.
POSITION = {"file_name": "string", "timestamp": "timestamp", "partition": "int", "number": "long"}


def _from_source(rows: DataFrame, rank: int, source: str, position: Mapping[str, str]) -> DataFrame:
    parts = [F.col(position[p]).cast(t).alias(p) if p in position else F.lit(None).cast(t).alias(p) for p, t in POSITION.items()]
    order = F.struct(F.lit(rank).alias("rank"), *parts)
    return rows.select(*EXPORT_FIELDS, F.lit(source).alias("source"), order.alias("position"))


def all_rows(raw: DataFrame, lines: DataFrame, messages: DataFrame) -> DataFrame:
    """The rows of all three sources as texts, with ``source`` and ``position``."""
    export = raw.select(RAW_INDEX, *[F.col(c).alias(f) for c, f in zip(RAW_COLUMNS, EXPORT_FIELDS)])
    envelope = ("timestamp", "partition", "offset")
    sent = parse_observations(topic_messages(messages), EXPORT_FIELDS, keep=envelope)
    return (
        _from_source(export, 0, "raw", {"number": RAW_INDEX})
        .union(_from_source(parse_lines(lines), 1, "file", {"file_name": "file_name", "number": "line_no"}))
        .union(_from_source(sent, 2, "message", {"timestamp": "timestamp", "partition": "partition", "number": "offset"}))
    )


def unusable_reason() -> Column:
    """Why a row has no place in the table; null when it has one."""
    return (
        F.when(try_date("date").isNull(), "date")
        .when(~F.coalesce(F.col("hour").rlike(CLOCK_TIME), F.lit(False)), "hour")
        .when(F.coalesce(F.col("station_code"), F.lit("")) == "", "station_code")
    )


def observation_history(rows: DataFrame) -> DataFrame:
    """One row per station, date and hour, and one per unusable row.

    Unusable rows have a ``reason`` and their ``position``; both are null for
    observations.  ``copies`` counts the rows that an observation stands for,
    so its sum is the number of input rows.  An unusable row is a group of its
    own, which lets one pass over the sources serve both.
    """
    measure = lambda c: F.when(~is_marker(c), numeral(c))
    values = {c: measure(c) for c in MEASURES} | {c: F.nullif(F.col(c), F.lit("")) for c in TEXTS}
    typed = select_once(rows, [*KEY, "source", "position"], {**values, "reason": unusable_reason()})
    own = F.when(F.col("reason").isNotNull(), F.col("position")).alias("unusable")
    latest = typed.groupBy(*KEY, "reason", own).agg(
        F.max_by(F.struct(*values, "source"), "position").alias("row"), F.count("*").alias("copies")
    )
    return latest.select(
        "station_code", try_date("date").alias("date"), "hour", "row.*", "copies",
        "reason", F.col("unusable").alias("position"), F.when(F.col("reason").isNotNull(), F.col("date")).alias("date_text"),
    )
