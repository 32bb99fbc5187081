"""Topic sinks: a Kafka broker or a Parquet archive of outgoing messages.

An archive holds what a producer sends (``key``, ``value``, ``topic``,
``partition``) in one folder per topic and partition, like a broker's
logs; offsets and timestamps are a broker's to assign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.topics import Topic
from .layout import balance_for_write


def _outgoing(df: DataFrame, topic: Topic) -> DataFrame:
    cols = [c for c in ("key", "value", "partition") if c in df.columns]
    if "value" not in cols:
        raise ValueError("a message needs a value column")
    out = df.select(*cols)
    if topic.is_kafka():
        return out
    if "key" not in cols:
        out = out.withColumn("key", F.lit(None).cast("binary"))
    if "partition" not in cols:
        out = out.withColumn("partition", F.lit(None).cast("int"))
    return out.select(
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.lit(topic.name).alias("topic"),
        F.col("partition").cast("int"),
    )


def publish(df: DataFrame, topic: Topic) -> None:
    """Sends every row as one message: ``value``, optional ``key`` and
    ``partition`` (the target partition)."""
    out = _outgoing(df, topic)
    if topic.is_kafka():
        out.write.format("kafka").options(**topic.options).option("topic", topic.name).save()
    else:
        (
            balance_for_write(out, ["topic", "partition"])
            .write.mode("append")
            .partitionBy("topic", "partition")
            .parquet(topic.path)
        )


def publish_stream(
    df: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends a message for each streamed row; the checkpoint makes a
    restarted query resume where it stopped, each file or offset once."""
    out = _outgoing(df, topic)
    writer = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if topic.is_kafka():
        writer = writer.format("kafka").options(**topic.options).option("topic", topic.name)
        return writer.start()
    return writer.format("parquet").partitionBy("topic", "partition").start(topic.path)


def write_quarantine(df: DataFrame, folder: str) -> None:
    """Appends rejected messages, bytes included, to a quarantine table."""
    df.write.mode("append").parquet(folder)


def archive_messages(messages: DataFrame, folder: str) -> None:
    """Stores messages as a topic archive laid out like a broker's logs:
    one folder per topic and partition.

    ``balance_for_write`` sizes the files: a large partition is split over
    several files and small ones are not scattered over one file per
    writing task.
    """
    (
        balance_for_write(messages, ["topic", "partition"])
        .write.partitionBy("topic", "partition")
        .parquet(folder)
    )
