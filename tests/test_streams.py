"""Streams equal batch, laws between jobs, and restarts on a checkpoint."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from obsflow.plans import messages, streams
from obsflow.schema import OBS_TOPIC
from obsflow.sinks.http import post_rows
from obsflow.sources.tables import read_table
from obsflow.sources.topics import Bytes, Topic
from obsflow.streaming import jobs
from obsflow.streaming.runner import await_all, final_state, read_batches

from . import golden

STATS = ("Avg_atm_p", "Max_air_p", "Min_air_p", "Avg_Humidity", "Max_temp", "Min_temp")


def _by_key(df, keys=("state", "year")):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def _close(a, b):
    return (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9)


def _within(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.15 * exact)


def test_console_summary_equals_batch(spark, sf001):
    stream = _by_key(streams.summary_stream_to_console(spark, sf001))
    batch = _by_key(messages.state_year_summary_exact(spark, sf001))
    assert stream.keys() == batch.keys()
    for k, s in stream.items():
        b = batch[k]
        assert all(_close(s[c], b[c]) for c in STATS), k
        assert _within(s.No_Station, b.No_Station), k


def test_count_stream_equals_batch_and_shards_sum(spark, sf001):
    batch = {r.year: r.No_Records for r in messages.records_per_year(spark, sf001).collect()}
    stream = {r.year: r.No_Records for r in streams.count_records_per_year_stream(spark, sf001).collect()}
    assert stream == batch
    sharded = streams.count_records_per_year_sharded(spark, sf001).collect()
    total = {}
    for r in sharded:
        total[r.year] = total.get(r.year, 0) + r.No_Records
    assert total == batch
    assert {r.shard for r in sharded} == {1, 2, 3, 4}


def test_dashboard_topic_and_table(spark, sf001):
    exact = _by_key(messages.state_year_summary_lenient(spark, sf001))
    topic = _by_key(streams.summary_stream_to_dashboard_topic(spark, sf001))
    table = _by_key(streams.latest_dashboard_rows(spark, sf001))
    assert topic.keys() == exact.keys() == table.keys()
    for k in exact:
        assert all(_close(topic[k][c], exact[k][c]) for c in STATS), k
        assert _within(topic[k].No_Station, exact[k].No_Station), k
        assert tuple(table[k]) == tuple(topic[k]), k


def test_tail_shows_demo_messages(spark, sf001):
    got = streams.tail_topic(spark, sf001)
    demo = read_table(spark, sf001, "weather_messages").where(F.col("topic") == "weather_demo")
    text = lambda data: None if data is None else bytes(data).decode("utf-8", errors="replace")
    want = [(r.partition, r.offset, text(r.key), text(r.value)) for r in demo.collect()]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_restart_loses_and_doubles_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="restart-")
    msgs = read_table(spark, sf001, "weather_messages").where(F.col("topic") == OBS_TOPIC)
    msgs.where("partition < 11").write.partitionBy("topic", "partition").parquet(f"{root}/topic/wave=0")
    topic = Topic(OBS_TOPIC, path=f"{root}/topic")
    await_all([jobs.stream_count_update(spark, topic, f"{root}/cp", f"{root}/out",
                                        console=False, max_per_trigger=4)])
    first = final_state(read_batches(spark, f"{root}/out"), ["year"]).collect()
    assert first and all(r.year is None or int(r.year) % 1000 < 11 for r in first)
    msgs.where("partition >= 11").write.partitionBy("topic", "partition").parquet(f"{root}/topic/wave=1")
    await_all([jobs.stream_count_update(spark, topic, f"{root}/cp", f"{root}/out",
                                        console=False, max_per_trigger=4)])
    got = {r.year: r.No_Records for r in final_state(read_batches(spark, f"{root}/out"), ["year"]).collect()}
    assert got == {r.year: r.No_Records for r in messages.records_per_year(spark, sf001).collect()}


class FailingTransport:
    def post(self, url, body, headers):
        return 503


def test_http_sink_fails_on_error_status(spark):
    df = spark.createDataFrame([('{"a": "1"}',)], "value string")
    with pytest.raises(Exception, match="503"):
        post_rows(df, "http://endpoint.invalid/", FailingTransport())


def test_forwarded_bodies_are_the_result_messages(spark, sf001):
    bodies = streams.forward_summaries_http(spark, sf001)
    keys = {(r.state, r.year) for r in bodies.collect()}
    exact = _by_key(messages.state_year_summary_lenient(spark, sf001))
    assert keys == set(exact)
    assert all(r.No_Station.isdigit() for r in bodies.collect())


def test_partition_count_stream_equals_batch(spark, sf001):
    stream = streams.partition_message_counts_stream(spark, sf001).collect()
    batch = read_table(spark, sf001, "weather_messages").where(F.col("topic") == OBS_TOPIC)
    want = {r.partition: r["count"] for r in batch.groupBy("partition").count().collect()}
    assert {r.partition: r.messages for r in stream} == want
    assert {r.topic for r in stream} == {OBS_TOPIC}


def test_dashboard_topic_restart_keeps_snapshots_whole(spark, sf001):
    from obsflow.operators.dashboard import latest_per_key, parse_snapshots

    root = tempfile.mkdtemp(prefix="dash-restart-")
    msgs = read_table(spark, sf001, "weather_messages").where(F.col("topic") == OBS_TOPIC)
    source = Topic(OBS_TOPIC, path=f"{root}/topic")
    result = Topic("dashboard_summary", path=f"{root}/result")
    msgs.where("offset % 2 = 0").write.partitionBy("topic", "partition").parquet(f"{root}/topic/wave=0")
    await_all([jobs.stream_summary_to_topic(spark, source, result, f"{root}/cp", max_per_trigger=8)])
    msgs.where("offset % 2 = 1").write.partitionBy("topic", "partition").parquet(f"{root}/topic/wave=1")
    await_all([jobs.stream_summary_to_topic(spark, source, result, f"{root}/cp", max_per_trigger=8)])
    got = _by_key(latest_per_key(parse_snapshots(jobs.result_messages(spark, result), "_order"), "_order"))
    exact = _by_key(messages.state_year_summary_lenient(spark, sf001))
    assert got.keys() == exact.keys()
    for k in exact:
        assert all(_close(got[k][c], exact[k][c]) for c in STATS), k
        assert _within(got[k].No_Station, exact[k].No_Station), k


def test_assign_reads_listed_partitions_from_their_offsets(spark, sf001):
    root = tempfile.mkdtemp(prefix="assign-")
    msgs = read_table(spark, sf001, "weather_messages")
    msgs.write.partitionBy("topic", "partition").parquet(f"{root}/topic")
    topic = Topic(OBS_TOPIC, path=f"{root}/topic")
    from obsflow.sources.topics import assign
    from obsflow.streaming.runner import BatchRecorder, run_until_caught_up

    src = assign(spark, topic, [3, 8, 9], starts={8: 100})
    run_until_caught_up(jobs.tail_stream(src), "append", f"{root}/cp", BatchRecorder(f"{root}/out"))
    got = sorted((r.partition, r.offset) for r in read_batches(spark, f"{root}/out").collect())
    want = sorted(
        (r.partition, r.offset)
        for r in msgs.where("topic = 'weather_obs' AND partition IN (3, 8, 9)").collect()
        if not (r.partition == 8 and r.offset < 100)
    )
    assert got == want


def test_tables_are_streamed_in_place_in_bounded_batches(spark, sf001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="many-files-")
    table = f"{folder}/weather_messages.parquet"
    read_table(spark, sf001, "weather_messages").repartition(6).write.parquet(table)
    monkeypatch.setattr(streams, "BATCH_BYTES", Bytes(200_000))
    emitted = streams.summary_batch_emissions(spark, folder)
    assert emitted.select("batch_id").distinct().count() >= 2
    stream = {r.year: r.No_Records for r in streams.count_records_per_year_stream(spark, folder).collect()}
    batch = {r.year: r.No_Records for r in messages.records_per_year(spark, sf001).collect()}
    assert stream == batch


def test_a_running_stream_picks_up_new_files(spark):
    """Made-up messages that arrive while the count runs."""
    from obsflow.schema import ENVELOPE_SCHEMA
    from obsflow.streaming.runner import CONTINUOUSLY

    root = tempfile.mkdtemp(prefix="running-")

    def arrive(wave):
        for w, rows in ((wave, golden.envelopes(wave)),):
            spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{root}/topic/wave={w}")

    arrive(0)
    query = jobs.stream_count_update(
        spark, Topic(OBS_TOPIC, path=f"{root}/topic"), f"{root}/cp", f"{root}/out", console=False, trigger=CONTINUOUSLY)
    try:
        query.processAllAvailable()
        before = final_state(read_batches(spark, f"{root}/out"), ["year"]).agg(F.sum("No_Records")).first()[0]
        arrive(1)
        query.processAllAvailable()
        after = final_state(read_batches(spark, f"{root}/out"), ["year"]).agg(F.sum("No_Records")).first()[0]
        assert query.isActive and after > before > 0
    finally:
        query.stop()


def test_a_failed_stream_stops_the_others_at_once(spark, sf001):
    from obsflow.streaming.runner import CONTINUOUSLY, BatchRecorder, start_stream

    def fail(batch, batch_id):
        raise ValueError("made to fail")

    root = tempfile.mkdtemp(prefix="failing-")
    rows = lambda: spark.readStream.format("rate").load()
    endless = start_stream(rows(), "append", f"{root}/a", BatchRecorder(f"{root}/out"), trigger=CONTINUOUSLY)
    failing = start_stream(rows(), "append", f"{root}/b", fail)
    with pytest.raises(Exception, match="made to fail"):
        await_all([endless, failing])
    assert not endless.isActive


def test_batch_emissions_end_in_the_summaries(spark, sf001):
    emitted = streams.summary_batch_emissions(spark, sf001)
    update = emitted.where("stream = 'update'").drop("stream")
    complete = emitted.where("stream = 'complete'").drop("stream")
    latest = _by_key(final_state(update, ["state", "year"]))
    strict = _by_key(messages.state_year_summary_exact(spark, sf001))
    assert latest.keys() == strict.keys()
    assert all(_close(latest[k][c], strict[k][c]) for k in strict for c in STATS)
    last = complete.agg(F.max("batch_id")).first()[0]
    final = _by_key(complete.where(F.col("batch_id") == last))
    lenient = _by_key(messages.state_year_summary_lenient(spark, sf001))
    assert final.keys() == lenient.keys()
    assert all(_close(final[k][c], lenient[k][c]) for k in lenient for c in STATS)
