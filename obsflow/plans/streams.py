"""Streaming jobs over the archived topic, run until caught up.

Each job streams the ``weather_messages`` table in place, as an archived
topic, in micro-batches of a bounded size, and returns the final result read
back from what its sink wrote.  Console output shows each micro-batch.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.dashboard import latest_per_key, parse_snapshots
from ..schema import (
    DASHBOARD_TOPIC,
    DEMO_TOPIC,
    ENVELOPE_SCHEMA,
    LENIENT_FLOOR,
    OBS_TOPIC,
    STRICT_FLOOR,
    SUMMARY_COLUMNS,
)
from ..session import run_folder
from ..sources.tables import read_table
from ..sources.topics import Bytes, Topic
from ..streaming import jobs
from ..streaming.chain import DashboardChain
from ..streaming.runner import await_all, final_state, read_batches
from .export import RAW
from .messages import MESSAGES

log = logging.getLogger(__name__)

# Archived bytes of a micro-batch: what is done again after a failure.
BATCH_BYTES = Bytes(64 << 30)
SUMMARY_KEYS = ["state", "year"]


@dataclass(frozen=True)
class Replay:
    """The archived topics of a data folder and the folder of one job run."""

    run: str
    obs: Topic
    demo: Topic


def replay_topics(spark: SparkSession, folder: str, name: str) -> Replay:
    """A new run folder and the archived topics to stream from.

    The table may be one file or a folder of files.  Spark streams a single
    file only when the path is a pattern, so the path is written as one.
    """
    path = f"{folder.rstrip('/')}/{MESSAGES}.parque[t]"
    return Replay(run_folder(spark, name), Topic(OBS_TOPIC, path=path), Topic(DEMO_TOPIC, path=path))


def _output_schema(spark: SparkSession, transform) -> StructType:
    """Schema of a stream transform's output, from an empty message table."""
    return transform(spark.createDataFrame([], ENVELOPE_SCHEMA)).schema


def _emitted(spark: SparkSession, folder: str, transform) -> DataFrame:
    return read_batches(spark, folder, empty_schema=_output_schema(spark, transform))


def count_records_per_year_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the running yearly record count (update mode)."""
    r = replay_topics(spark, folder, "count-stream")
    await_all([jobs.stream_count_update(
        spark, r.obs, f"{r.run}/checkpoint", f"{r.run}/emitted", max_per_trigger=BATCH_BYTES)])
    return final_state(_emitted(spark, f"{r.run}/emitted", jobs.count_stream), ["year"])


def partition_message_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the running message count per weather_obs partition."""
    r = replay_topics(spark, folder, "partition-count")
    await_all([jobs.stream_partition_counts(
        spark, r.obs, f"{r.run}/checkpoint", f"{r.run}/emitted", max_per_trigger=BATCH_BYTES)])
    return final_state(
        _emitted(spark, f"{r.run}/emitted", jobs.partition_count_stream), ["topic", "partition"])


def pressure_fall_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Standing alerts: pressure more than 6 mb below that of three hours earlier."""
    r = replay_topics(spark, folder, "pressure-alerts")
    await_all([jobs.stream_pressure_alerts(
        spark, r.obs, f"{r.run}/checkpoint", f"{r.run}/emitted", max_per_trigger=BATCH_BYTES)])
    emitted = _emitted(spark, f"{r.run}/emitted", jobs.pressure_alert_stream)
    return final_state(emitted, ["station_code", "observed_at"]).where("is_alert").drop("is_alert")


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Times of more than a day without an observation of a station."""
    r = replay_topics(spark, folder, "station-outages")
    await_all([jobs.stream_station_outages(spark, r.obs, f"{r.run}/checkpoint", r.run, max_per_trigger=BATCH_BYTES)])
    schema = StructType.fromDDL("station_code string, last_seen timestamp, back_at timestamp")
    emitted = read_batches(spark, f"{r.run}/outages", empty_schema=schema)
    hours = (F.unix_seconds("back_at") - F.unix_seconds("last_seen")) / 3600
    standing = final_state(emitted, ["station_code", "last_seen"]).where("back_at IS NOT NULL")
    return standing.withColumn("silent_hours", hours)


def count_records_per_year_sharded(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of four independent yearly counts over partition sets."""
    r = replay_topics(spark, folder, "sharded-count")
    queries = jobs.stream_sharded_counts(
        spark, r.obs, f"{r.run}/checkpoint", f"{r.run}/emitted", max_per_trigger=BATCH_BYTES)
    await_all(list(queries.values()))
    parts = [
        final_state(_emitted(spark, f"{r.run}/emitted/shard={s}", jobs.count_stream), ["year"])
        .select(F.lit(s).alias("shard"), "year", "No_Records")
        for s in queries
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _strict_summary(df: DataFrame) -> DataFrame:
    return jobs.summary_stream(df, STRICT_FLOOR)


def _lenient_summary(df: DataFrame) -> DataFrame:
    return jobs.summary_stream(df, LENIENT_FLOOR)


def summary_stream_to_console(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the flagship streaming summary (floor -1, update mode)."""
    r = replay_topics(spark, folder, "summary-console")
    await_all([jobs.stream_summary_update(
        spark, r.obs, f"{r.run}/checkpoint", f"{r.run}/emitted", max_per_trigger=BATCH_BYTES)])
    return final_state(_emitted(spark, f"{r.run}/emitted", _strict_summary), SUMMARY_KEYS)


def _dashboard_topic(spark: SparkSession, folder: str, name: str) -> tuple[str, Topic]:
    r = replay_topics(spark, folder, name)
    result = Topic(DASHBOARD_TOPIC, path=f"{r.run}/result-topic")
    await_all([jobs.stream_summary_to_topic(
        spark, r.obs, result, f"{r.run}/checkpoint", max_per_trigger=BATCH_BYTES)])
    return r.run, result


def _typed_summary(table: DataFrame) -> DataFrame:
    return table.select(
        *SUMMARY_KEYS,
        *[F.col(c).cast("bigint" if c == "No_Station" else "double").alias(c) for c in SUMMARY_COLUMNS],
    )


def _no_summary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], _output_schema(spark, _lenient_summary))


def summary_stream_to_dashboard_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard summary (floor -1000, complete mode) as published:
    the typed rows of the last snapshot on the result topic."""
    _, result = _dashboard_topic(spark, folder, "summary-dashboard")
    messages = jobs.result_messages(spark, result)
    return latest_per_key(parse_snapshots(messages, "_order"), "_order")


def latest_dashboard_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard table kept up to date from the result topic."""
    run, result = _dashboard_topic(spark, folder, "dashboard-table")
    await_all([jobs.stream_dashboard_upsert(
        spark, result, f"{run}/dashboard", f"{run}/upsert-checkpoint")])
    table = jobs.latest_dashboard_version(spark, f"{run}/dashboard")
    return _no_summary(spark) if table is None else _typed_summary(table)


def replay_export_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard table after the raw export went through yearly files and messages.

    The run folder keeps the files, the messages, every published summary and
    the rows without a date (``rejected``).
    """
    chain = DashboardChain(spark, run_folder(spark, "export-to-dashboard"))
    chain.start()
    try:
        chain.add(read_table(spark, folder, RAW))
        chain.catch_up()
    finally:
        chain.stop()
    log.info("rows without a date are in %s", chain.rejected)
    table = chain.dashboard()
    return _no_summary(spark) if table is None else _typed_summary(table)


def forward_summaries_http(spark: SparkSession, folder: str, url: str | None = None,
                           transport=None) -> DataFrame:
    """Result-topic messages POSTed as JSON bodies; returns the bodies.

    Without a ``url`` and ``transport`` nothing is sent and the bodies are
    only written to the run folder.
    """
    run, result = _dashboard_topic(spark, folder, "forward-http")
    bodies = f"{run}/requests"
    await_all([jobs.stream_record_requests(spark, result, bodies, f"{run}/record-checkpoint")])
    if url and transport:
        await_all([jobs.stream_forward_http(spark, result, url, transport, f"{run}/forward-checkpoint")])
    schema = ", ".join(f"{c} string" for c in (*SUMMARY_KEYS, *SUMMARY_COLUMNS))
    sent = read_batches(spark, bodies, empty_schema=StructType().add("value", "string"))
    return sent.select(F.from_json("value", schema).alias("body")).select("body.*")


def summary_batch_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """What each micro-batch of the update-mode (floor -1) and complete-mode
    (floor -1000) summary streams emitted."""
    r = replay_topics(spark, folder, "summary-emissions")
    await_all([
        jobs.stream_summary_update(spark, r.obs, f"{r.run}/cp-update", f"{r.run}/update",
                                   console=False, max_per_trigger=BATCH_BYTES),
        jobs.stream_summary_complete(spark, r.obs, f"{r.run}/cp-complete", f"{r.run}/complete",
                                     console=False, max_per_trigger=BATCH_BYTES),
    ])
    update = _emitted(spark, f"{r.run}/update", _strict_summary)
    complete = _emitted(spark, f"{r.run}/complete", _lenient_summary)
    return update.select(F.lit("update").alias("stream"), "*").unionByName(
        complete.select(F.lit("complete").alias("stream"), "*"))


def tail_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather_demo message as text, as the console tail showed it."""
    r = replay_topics(spark, folder, "tail")
    await_all([jobs.stream_tail(
        spark, r.demo, f"{r.run}/checkpoint", f"{r.run}/emitted", max_per_trigger=BATCH_BYTES)])
    return _emitted(spark, f"{r.run}/emitted", jobs.tail_stream).select(
        "partition", "offset", "key", "value")
