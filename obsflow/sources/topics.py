"""Topic sources: a live Kafka broker or an archive of its messages.

A topic is read either from Kafka (``fmt="kafka"``, which needs the
spark-sql-kafka connector on the classpath) or from a Parquet archive that
holds the columns Spark's Kafka source delivers (``key, value, topic,
partition, offset, timestamp, timestampType``).  Both give the same
envelope DataFrame, so every job downstream is the same.

Archive folders may be laid out flat or partitioned by ``topic`` and
``partition``; either way ``topic``/``partition`` filters reach the scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schema import ENVELOPE_SCHEMA

# A stream that starts on an empty folder needs the columns which later become
# folder names in the last places, where Spark puts them.
FOLDER_COLUMNS = ("topic", "partition")
ARCHIVE_SCHEMA = StructType(sorted(ENVELOPE_SCHEMA, key=lambda f: f.name in FOLDER_COLUMNS))

EARLIEST = -2
LATEST = -1


class Bytes(int):
    """A size that bounds the micro-batches of an archive."""


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``path`` is the archive folder (or file) for ``fmt="parquet"``;
    ``options`` are passed to the Kafka source, e.g.
    ``{"kafka.bootstrap.servers": "host:9092"}``.
    """

    name: str
    path: str | None = None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def is_kafka(self) -> bool:
        return self.fmt == "kafka"


def subscribe_options(topic: Topic, starting: str = "earliest") -> dict[str, str]:
    """Kafka source options that read every partition of a topic."""
    return {**topic.options, "subscribe": topic.name, "startingOffsets": starting}


def assign_options(topic: Topic, starts: Mapping[int, int]) -> dict[str, str]:
    """Kafka source options that read listed partitions from given offsets.

    An offset of -2 means the earliest message, -1 the latest.
    """
    parts = sorted(int(p) for p in starts)
    return {
        **topic.options,
        "assign": json.dumps({topic.name: parts}),
        "startingOffsets": json.dumps(
            {topic.name: {str(p): int(starts[p]) for p in parts}}
        ),
    }


def range_options(
    topic: Topic, starts: Mapping[int, int], ends: Mapping[int, int]
) -> dict[str, str]:
    """Kafka batch options for offsets [start, end) of listed partitions."""
    opts = assign_options(topic, starts)
    opts["endingOffsets"] = json.dumps(
        {topic.name: {str(p): int(e) for p, e in sorted(ends.items())}}
    )
    return opts


def _archive(reader, topic: Topic):
    if not topic.path:
        raise ValueError(f"topic {topic.name!r} has no archive path")
    return reader.schema(ARCHIVE_SCHEMA).parquet(topic.path).select(*ENVELOPE_SCHEMA.names)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of a topic as a batch table."""
    if topic.is_kafka():
        return spark.read.format("kafka").options(**subscribe_options(topic)).load()
    return _archive(spark.read, topic).where(F.col("topic") == topic.name)


def read_offset_range(
    spark: SparkSession,
    topic: Topic,
    partition: int,
    start: int,
    end: int,
) -> DataFrame:
    """Messages of one partition with ``start <= offset < end`` (batch)."""
    if topic.is_kafka():
        opts = range_options(topic, {partition: start}, {partition: end})
        return spark.read.format("kafka").options(**opts).load()
    return read_topic(spark, topic).where(
        (F.col("partition") == partition)
        & (F.col("offset") >= start)
        & (F.col("offset") < end)
    )


def _bounded(reader, max_per_trigger: int | None):
    """An archive reader with bounded micro-batches."""
    if not max_per_trigger:
        return reader
    unit = "maxBytesPerTrigger" if isinstance(max_per_trigger, Bytes) else "maxFilesPerTrigger"
    return reader.option(unit, int(max_per_trigger))


def subscribe(
    spark: SparkSession,
    topic: Topic,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of every partition of a topic, from its earliest message.

    ``max_per_trigger`` bounds a micro-batch: offsets for Kafka; for an
    archive, files, or bytes when given as ``Bytes``.
    """
    if topic.is_kafka():
        reader = spark.readStream.format("kafka").options(
            **subscribe_options(topic, starting)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_per_trigger))
        return reader.load()
    if starting != "earliest":
        raise ValueError("an archive is always read from its earliest message")
    reader = _bounded(spark.readStream, max_per_trigger)
    return _archive(reader, topic).where(F.col("topic") == topic.name)


def assign(
    spark: SparkSession,
    topic: Topic,
    partitions: Iterable[int],
    starts: Mapping[int, int] | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the listed partitions of a topic, each from its own offset."""
    parts = sorted(set(int(p) for p in partitions))
    starts = {p: (starts or {}).get(p, EARLIEST) for p in parts}
    if topic.is_kafka():
        reader = spark.readStream.format("kafka").options(**assign_options(topic, starts))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_per_trigger))
        return reader.load()
    if any(o == LATEST for o in starts.values()):
        raise ValueError("an archive has no latest offset to start from")
    reader = _bounded(spark.readStream, max_per_trigger)
    df = _archive(reader, topic).where(
        (F.col("topic") == topic.name) & F.col("partition").isin(parts)
    )
    cond = None
    for p, o in starts.items():
        if o > 0:
            c = (F.col("partition") != p) | (F.col("offset") >= o)
            cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)
