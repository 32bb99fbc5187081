"""Topic audits against brute-force versions on built rows and test tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from obsflow.operators import topic_audit
from obsflow.plans import messages
from obsflow.schema import ENVELOPE_SCHEMA
from obsflow.sources.tables import read_table


def _messages(spark, offsets_by_partition):
    """Made-up messages with the given offsets and a dummy payload."""
    rows = []
    for (topic, part), offsets in offsets_by_partition.items():
        for o in offsets:
            rows.append((None, b"x", topic, part, o, dt.datetime(2026, 11, 2), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


@pytest.mark.parametrize("size", [1, 7, 1 << 14])
def test_running_count_matches_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(topic_audit, "BUCKET_MESSAGES", size)
    rnd = random.Random(7)
    offsets = {
        ("weather_obs", 8): sorted(rnd.sample(range(0, 5000), 700)),
        ("weather_obs", 9): list(range(0, 50)),
        ("weather_demo", 0): [0, 7, 1000000],
    }
    got = {(r.topic, r.partition, r.offset): r.n
           for r in topic_audit.running_message_count(_messages(spark, offsets)).collect()}
    want = {(t, p, o): i + 1 for (t, p), offs in offsets.items() for i, o in enumerate(offs)}
    assert got == want


def test_running_count_law(spark, sf001):
    rows = messages.count_partition_messages(spark, sf001).collect()
    n_msgs = read_table(spark, sf001, "weather_messages").where(
        "topic = 'weather_obs' AND partition = 8").count()
    assert max(r.n for r in rows) == n_msgs == len(rows)
    assert sorted(r.n for r in rows) == list(range(1, n_msgs + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    est = {(r.state, r.year): r.No_Station for r in messages.state_year_summary(spark, folder).collect()}
    exact = {(r.state, r.year): r.No_Station for r in messages.state_year_summary_exact(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= max(2, 0.15 * exact[k]) for k in exact)
    counts = messages.station_count_estimate(spark, folder).collect()
    obs = messages.observations(spark, folder, ("year", "state", "station_code"), keep=())
    exact_counts = obs.groupBy("year", "state").agg(F.count_distinct("station_code").alias("n"))
    truth = {(r.year, r.state): r.n for r in exact_counts.collect()}
    assert {(r.year, r.state) for r in counts} == set(truth)
    assert all(abs(r.No_Station - truth[(r.year, r.state)]) <= max(2, 0.15 * truth[(r.year, r.state)])
               for r in counts)


def test_parse_messages_matches_python_json(spark, sf001):
    import json

    parsed = {(r.topic, r.partition, r.offset): r for r in messages.parse_messages(spark, sf001).collect()}
    raw = read_table(spark, sf001, "weather_messages").collect()
    assert len(parsed) == len(raw)
    for m in raw:
        got = parsed[(m.topic, m.partition, m.offset)]
        try:
            text = bytes(m.value).decode("latin-1" if m.topic == "weather_demo" else "utf-8")
            obj = json.loads(text)
        except (TypeError, ValueError, UnicodeDecodeError):
            obj = None
        if not isinstance(obj, dict):
            obj = {}
        for f in ("date", "station", "stp", "year"):
            v = obj.get(f)
            assert got[f] == (None if v is None else str(v)), (m.topic, m.offset, f)


def test_quarantine_keeps_message_bytes(spark, sf001):
    import tempfile

    from obsflow.sinks.topics import write_quarantine

    msgs = read_table(spark, sf001, "weather_messages")
    out = tempfile.mkdtemp(prefix="quarantine-") + "/q"
    write_quarantine(topic_audit.malformed_messages(msgs), out)
    kept = {(r.topic, r.partition, r.offset): (r.key, r.value, r.reason)
            for r in spark.read.parquet(out).collect()}
    source = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in msgs.collect()}
    assert kept and all(kept[k][:2] == source[k] for k in kept)
    assert {v[2] for v in kept.values()} <= {"null_value", "not_json", "not_object", "no_fields"}


#: Made-up payloads that look like observations but are not JSON.
NOT_JSON = [b'{"date":"a"} xyz', b"{'date':'a'}", b'{"date":"a\nb"}', '{"date":"\u00e9"}'.encode("latin-1"), b'{"date":NaN}', b'{"date":"a"},{"date":"b"}', b""]


def test_only_whole_json_counts(spark, tmp_path):
    from obsflow.operators.observations import parse_observations
    from obsflow.operators.topic_audit import malformed_messages

    good = [b'{"date":"a","year":"2000"}', b' {"date":"a"} ']
    rows = [("weather_obs", 0, i, None, value) for i, value in enumerate(good + NOT_JSON)]
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    dates = {r.offset: r.date for r in parse_observations(table, ("date", "year")).collect()}
    assert dates == {i: "a" if i < len(good) else None for i in range(len(rows))}
    found = {r.offset: r.reason for r in malformed_messages(table).collect()}
    assert found == {i: "not_json" for i in range(len(good), len(rows))}
    for topic, latin in (("weather_obs", None), ("weather_demo", "\u00e9")):
        folder = f"{tmp_path}/{topic}"
        table.withColumn("topic", F.lit(topic)).write.parquet(f"{folder}/weather_messages.parquet")
        parsed = {r.offset: (r.date, r.year) for r in messages.parse_messages(spark, folder).collect()}
        # The fourth bad payload is ISO-8859-1, the charset of one of the topics.
        wanted = {i: (None, None) for i in range(len(rows))} | {0: ("a", "2000"), 1: ("a", None), len(good) + 3: (latin, None)}
        assert parsed == wanted


def test_running_count_with_one_far_offset(spark, monkeypatch):
    """Made-up offsets: one lies so far off that equal widths would put all others together."""
    from obsflow.operators import topic_audit

    monkeypatch.setattr(topic_audit, "BUCKET_MESSAGES", 500)
    offsets = [*range(0, 10_000, 2), 10**12]
    table = spark.createDataFrame([("t", i % 3 == 0, o) for i, o in enumerate(offsets)], "topic string, partition boolean, offset long")
    got = {(r.partition, r.offset): r.n for r in topic_audit.running_message_count(table).collect()}
    expected, seen = {}, {True: 0, False: 0}
    for i, offset in enumerate(offsets):
        seen[i % 3 == 0] += 1
        expected[i % 3 == 0, offset] = seen[i % 3 == 0]
    assert got == expected


def test_coverage_needs_a_year(spark):
    from obsflow.operators.quality import station_year_coverage

    rows = [("A", "NaN", None, "00:00"), ("A", "2000-01-01", "2000", "00:00"), ("A", "2000-01-01", "2000", "00:30")]
    table = spark.createDataFrame(rows, "station_code string, date string, year string, hour string")
    assert [(r.year, r.observed_hours) for r in station_year_coverage(table).collect()] == [("2000", 1)]
