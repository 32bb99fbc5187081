"""Streaming jobs over topic and folder sources.

The transforms are the batch operators applied to streaming DataFrames;
only the output mode and the sink differ.  Aggregation state is keyed by
(year, state), so it grows with the number of groups, not with rows, and
no watermark is set: producers replay years in any order, so arrival says
nothing about how late a row is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ..functions.json import parse_text_map, to_json_object
from ..functions.text import display_text, encode_text
from ..operators import summary
from ..operators.dashboard import merge_snapshots, parse_snapshots
from ..operators.observations import parse_observations
from ..operators.outages import RUNS, changed_outages, merge_runs, observed_days, outages
from ..operators.pressure import alerts_and_corrections, pressure_changes
from ..operators.topic_audit import partition_message_counts
from ..schema import LENIENT_FLOOR, OBS_FIELDS, STRICT_FLOOR, SUMMARY_MEASURES
from ..sinks.http import post_rows
from ..sinks.topics import publish, publish_stream
from ..sources import topics
from ..sources.files import stream_csv_text
from ..sources.topics import Topic
from ..sources.folders import new_run, newest_runs
from .runner import ON_DISK_STATE, UNTIL_CAUGHT_UP, BatchRecorder, read_batches, start_stream

# Messages of a micro-batch that the topic tail prints.
TAIL_ROWS = 20

SUMMARY_INPUT = ("state", "year", "station_code", *SUMMARY_MEASURES)

# Partition sets of the four independent yearly counts.
SHARDS = {1: range(0, 8), 2: range(8, 13), 3: range(13, 18), 4: range(18, 22)}


def summary_stream(messages: DataFrame, floor: float, exact: bool = False) -> DataFrame:
    """Running state/year summary of an observation-topic stream."""
    obs = parse_observations(messages, SUMMARY_INPUT, keep=())
    return summary.state_year_summary(obs, floor, exact=exact)


def count_stream(messages: DataFrame) -> DataFrame:
    """Running count per year of messages with a non-null date."""
    return summary.records_per_year(parse_observations(messages, ("date", "year"), keep=()))


def partition_count_stream(messages: DataFrame) -> DataFrame:
    """Running number of messages per topic partition, whatever the payload."""
    return partition_message_counts(messages)


def tail_stream(messages: DataFrame) -> DataFrame:
    """Each message's key and value as UTF-8 text (invalid bytes as U+FFFD)."""
    return messages.select(
        "partition", "offset",
        display_text("key").alias("key"), display_text("value").alias("value"),
    )


def demo_messages(rows: DataFrame, charset: str = "ISO-8859-1") -> DataFrame:
    """Rows as keyed messages: key ``key`` and the compact JSON of the
    non-null fields, both encoded in ``charset`` (unmappable characters as
    ``?``)."""
    value = to_json_object(rows.columns, keep_nulls=False)
    return rows.select(
        encode_text(F.lit("key"), charset).alias("key"),
        encode_text(value, charset, replacement="?").alias("value"),
    )


def stream_summary_update(
    spark: SparkSession, topic: Topic, checkpoint: str, folder: str,
    floor: float = STRICT_FLOOR, console: bool = True, max_per_trigger: int | None = None,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """The console summary: groups changed by each micro-batch, update mode."""
    df = summary_stream(topics.subscribe(spark, topic, max_per_trigger=max_per_trigger), floor)
    return start_stream(df, "update", checkpoint, BatchRecorder(folder, console), trigger=trigger)


def stream_summary_complete(
    spark: SparkSession, topic: Topic, checkpoint: str, folder: str,
    floor: float = LENIENT_FLOOR, console: bool = False, max_per_trigger: int | None = None,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Every group after each micro-batch, complete mode."""
    df = summary_stream(topics.subscribe(spark, topic, max_per_trigger=max_per_trigger), floor)
    return start_stream(df, "complete", checkpoint, BatchRecorder(folder, console), trigger=trigger)


class SnapshotPublisher:
    """``foreachBatch`` function publishing every summary row of a batch as
    one JSON object of text fields to a result topic.

    On an archive each batch goes to its own ``batch_id``/attempt folder,
    so a replayed batch never doubles a snapshot.
    """

    def __init__(self, topic: Topic):
        self.topic = topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        text = summary.stringify(batch)
        value = to_json_object(text.columns, keep_nulls=False)
        msgs = text.select(F.encode(value, "UTF-8").alias("value"))
        if self.topic.is_kafka():
            publish(msgs, self.topic)
            return
        path = f"{self.topic.path}/batch_id={batch_id}/attempt={new_run()}"
        msgs.withColumn("topic", F.lit(self.topic.name)).write.parquet(path)


def stream_summary_to_topic(
    spark: SparkSession, source: Topic, result: Topic, checkpoint: str,
    floor: float = LENIENT_FLOOR, max_per_trigger: int | None = None,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """The dashboard summary in complete mode, published after each batch."""
    df = summary_stream(topics.subscribe(spark, source, max_per_trigger=max_per_trigger), floor)
    return start_stream(df, "complete", checkpoint, SnapshotPublisher(result), trigger=trigger)


def stream_count_update(
    spark: SparkSession, topic: Topic, checkpoint: str, folder: str,
    console: bool = True, max_per_trigger: int | None = None,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Running yearly record count, updated years after each batch."""
    df = count_stream(topics.subscribe(spark, topic, max_per_trigger=max_per_trigger))
    return start_stream(df, "update", checkpoint, BatchRecorder(folder, console), trigger=trigger)


def stream_partition_counts(
    spark: SparkSession, topic: Topic, checkpoint: str, folder: str,
    console: bool = True, max_per_trigger: int | None = None,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Running message count per partition, updated partitions after each
    batch."""
    df = partition_count_stream(topics.subscribe(spark, topic, max_per_trigger=max_per_trigger))
    return start_stream(df, "update", checkpoint, BatchRecorder(folder, console), trigger=trigger)


def pressure_alert_stream(messages: DataFrame) -> DataFrame:
    """Running alerts for fast pressure falls, with corrections."""
    return alerts_and_corrections(pressure_changes(messages))


def stream_pressure_alerts(
    spark: SparkSession, topic: Topic, checkpoint: str, folder: str,
    console: bool = True, max_per_trigger: int | None = None,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """New, corrected and withdrawn pressure alerts after each batch.

    State has a row for each station and time, and none expires, since years
    may be replayed in any order; so it is kept on disk.
    """
    df = pressure_alert_stream(topics.subscribe(spark, topic, max_per_trigger=max_per_trigger))
    recorder = BatchRecorder(folder, console, num_rows=TAIL_ROWS)
    return start_stream(df, "update", checkpoint, recorder, trigger=trigger, settings=ON_DISK_STATE)


class OutageWatch:
    """``foreachBatch`` function that keeps each station's runs of observations.

    Every batch writes a new version of the runs, a few rows per station, and
    records the outages that are new, changed or withdrawn.  A batch that is
    replayed starts from the version before it.
    """

    def __init__(self, folder: str, console: bool = False):
        self.runs = f"{folder}/runs"
        self.recorder = BatchRecorder(f"{folder}/outages", console, num_rows=TAIL_ROWS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = {int(n): path for n, path in newest_runs(spark, self.runs, "batch_id", "attempt").items() if int(n) < batch_id}
        before = spark.read.schema(RUNS).parquet(versions[max(versions)]) if versions else spark.createDataFrame([], RUNS)
        path = f"{self.runs}/batch_id={batch_id}/attempt={new_run()}"
        merge_runs(before.unionByName(observed_days(batch))).write.parquet(path)
        self.recorder(changed_outages(outages(before), outages(spark.read.schema(RUNS).parquet(path))), batch_id)


def stream_station_outages(
    spark: SparkSession, topic: Topic, checkpoint: str, folder: str,
    console: bool = True, max_per_trigger: int | None = None,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """New, changed and withdrawn outages after each batch, under ``folder``/outages."""
    df = topics.subscribe(spark, topic, max_per_trigger=max_per_trigger)
    return start_stream(df, "append", checkpoint, OutageWatch(folder, console), trigger=trigger)


def stream_sharded_counts(
    spark: SparkSession, topic: Topic, checkpoint_root: str, folder_root: str,
    shards: Mapping[int, Sequence[int]] = SHARDS, console: bool = True,
    max_per_trigger: int | None = None,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> dict[int, StreamingQuery]:
    """One independent yearly count per disjoint partition set, each with
    its own checkpoint.  Their sum equals the single count only because a
    year lives in exactly one partition."""
    seen: set[int] = set()
    for parts in shards.values():
        if seen & set(parts):
            raise ValueError("shard partition sets must be disjoint")
        seen |= set(parts)
    out = {}
    for shard, parts in shards.items():
        src = topics.assign(spark, topic, parts, max_per_trigger=max_per_trigger)
        out[shard] = start_stream(
            count_stream(src), "update", f"{checkpoint_root}/shard={shard}",
            BatchRecorder(f"{folder_root}/shard={shard}", console), trigger=trigger,
        )
    return out


def stream_tail(
    spark: SparkSession, topic: Topic, checkpoint: str, folder: str,
    console: bool = True, max_per_trigger: int | None = None,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Appends each message's key and value as text, batch by batch.

    The console shows the first ``TAIL_ROWS`` messages of a batch and where
    the others are, since a batch of messages may be of any size.
    """
    df = tail_stream(topics.subscribe(spark, topic, max_per_trigger=max_per_trigger))
    recorder = BatchRecorder(folder, console, num_rows=TAIL_ROWS)
    return start_stream(df, "append", checkpoint, recorder, trigger=trigger)


def stream_csv_to_topic(
    spark: SparkSession, watch_folder: str, topic: Topic, checkpoint: str,
    header: bool = True, max_files_per_trigger: int | None = None,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """New CSV files of a folder, read by position as the 27 fields, published
    as keyed ISO-8859-1 JSON.  The checkpoint records which files are done,
    so a restarted query publishes each file once."""
    rows = stream_csv_text(spark, watch_folder, header=header,
                           max_files_per_trigger=max_files_per_trigger)
    msgs = demo_messages(rows.select(*OBS_FIELDS))
    return publish_stream(msgs, topic, checkpoint, trigger=dict(trigger))


# Columns of a result-topic archive written by ``SnapshotPublisher``.
RESULT_ARCHIVE_SCHEMA = "value binary, topic string, batch_id long, attempt string"


def result_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """A stream of result-topic messages with ``_order``, their topic order."""
    if topic.is_kafka():
        src = topics.subscribe(spark, topic)
        return src.select("value", F.struct("timestamp", "partition", "offset").alias("_order"))
    src = spark.readStream.schema(RESULT_ARCHIVE_SCHEMA).option("basePath", topic.path).parquet(topic.path)
    return src.select("value", F.col("batch_id").alias("_order"))


def result_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """All result-topic messages as a batch table with ``_order``."""
    if topic.is_kafka():
        src = topics.read_topic(spark, topic)
        return src.select("value", F.struct("timestamp", "partition", "offset").alias("_order"))
    empty = StructType([StructField("value", BinaryType()), StructField("topic", StringType())])
    rows = read_batches(spark, topic.path, RESULT_ARCHIVE_SCHEMA, empty_schema=empty)
    return rows.select("value", F.col("batch_id").alias("_order"))


class DashboardUpsert:
    """``foreachBatch`` function merging summary snapshots into the
    dashboard table by state and year.

    Each batch writes a new version of the table (one row per group, so a
    version stays as small as the number of groups).  The function keeps
    the path of the version it wrote last and merges into it; only the
    first batch after a (re)start looks the newest version up.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._latest: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self._latest is None:
            current = latest_dashboard_version(spark, self.folder)
        else:
            current = spark.read.parquet(self._latest)
        merged = merge_snapshots(current, parse_snapshots(batch, "_order"), "_order")
        path = f"{self.folder}/batch_id={batch_id}/attempt={new_run()}"
        merged.write.parquet(path)
        self._latest = path


def latest_dashboard_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest version of the dashboard table, or None before the first."""
    versions = newest_runs(spark, folder, "batch_id", "attempt")
    if not versions:
        return None
    return spark.read.parquet(versions[max(versions, key=int)])


def stream_dashboard_upsert(
    spark: SparkSession, result: Topic, table_folder: str, checkpoint: str,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Keeps the dashboard table up to date from the result topic."""
    return start_stream(
        result_stream(spark, result), "append", checkpoint, DashboardUpsert(table_folder), trigger=trigger
    )


def request_bodies(messages: DataFrame) -> DataFrame:
    """The JSON body to send for each result message.

    Each message must be a flat JSON object; anything else fails the batch
    before a request is sent.
    """
    return messages.select(F.to_json(parse_text_map(F.col("value").cast("string"))).alias("value"))


class HttpForwarder:
    """``foreachBatch`` function POSTing each result message to an endpoint."""

    def __init__(self, url: str, transport):
        self.url = url
        self.transport = transport

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        post_rows(request_bodies(batch), self.url, self.transport)


def stream_forward_http(
    spark: SparkSession, result: Topic, url: str, transport, checkpoint: str,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Forwards every result-topic message as a JSON POST.  The checkpoint
    keeps a restart from re-sending what was already delivered; a failed
    batch is retried, so delivery is at least once."""
    return start_stream(
        result_stream(spark, result), "append", checkpoint, HttpForwarder(url, transport), trigger=trigger
    )


def stream_record_requests(
    spark: SparkSession, result: Topic, folder: str, checkpoint: str,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """A dry run of ``stream_forward_http``: bodies are written to ``folder``
    by Spark instead of being sent."""
    recorder = BatchRecorder(folder, transform=request_bodies)
    return start_stream(result_stream(spark, result), "append", checkpoint, recorder, trigger=trigger)
