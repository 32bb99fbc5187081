"""Edges to external systems: Kafka options, HTTP transport, CSV inference."""

from __future__ import annotations

import json
import tempfile
import urllib.error

import pytest

from obsflow.sinks import http
from obsflow.sources.files import read_csv_inferred
from obsflow.sources.topics import Topic, assign_options, range_options, subscribe_options

BROKER = {"kafka.bootstrap.servers": "broker:9092"}


def test_subscribe_options():
    t = Topic("weather_obs", fmt="kafka", options=BROKER)
    assert subscribe_options(t) == {**BROKER, "subscribe": "weather_obs", "startingOffsets": "earliest"}


def test_assign_options_per_partition_offsets():
    t = Topic("weather_obs", fmt="kafka", options=BROKER)
    opts = assign_options(t, {8: -2, 0: -2, 12: 40})
    assert json.loads(opts["assign"]) == {"weather_obs": [0, 8, 12]}
    assert json.loads(opts["startingOffsets"]) == {"weather_obs": {"0": -2, "8": -2, "12": 40}}
    rng = range_options(t, {0: 0}, {0: 100})
    assert json.loads(rng["endingOffsets"]) == {"weather_obs": {"0": 100}}


class _Response:
    status = 201

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_urllib_transport_retries_then_succeeds(monkeypatch):
    calls = []

    def fake_urlopen(req, timeout):
        calls.append((req.get_method(), req.get_header("Content-type"), req.data, timeout))
        if len(calls) < 3:
            raise urllib.error.URLError("refused")
        return _Response()

    monkeypatch.setattr(http.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(http.time, "sleep", lambda s: None)
    t = http.UrllibTransport(timeout=2.0, retries=3)
    assert t.post("http://endpoint.invalid/x", b'{"a": "1"}', http.JSON_HEADERS) == 201
    assert len(calls) == 3 and calls[0][:2] == ("POST", "application/json") and calls[0][3] == 2.0


def test_urllib_transport_gives_up(monkeypatch):
    def refuse(req, timeout):
        raise urllib.error.URLError("refused")

    monkeypatch.setattr(http.urllib.request, "urlopen", refuse)
    monkeypatch.setattr(http.time, "sleep", lambda s: None)
    # The key in this URL is made up for the test.
    with pytest.raises(ConnectionError) as err:
        http.UrllibTransport(retries=1).post("http://secret.invalid/?key=abc", b"{}", {})
    assert "secret" not in str(err.value)


def test_recording_transport_needs_a_local_folder():
    with pytest.raises(ValueError):
        http.RecordingTransport("hdfs://cluster/requests")
    assert http.RecordingTransport("file:/tmp/x").folder == "/tmp/x"


def test_inferred_csv_keeps_times_as_text(spark):
    folder = tempfile.mkdtemp(prefix="infer-")
    # Two made-up export rows, one with a junk measure.
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as f:
        f.write("index,c01,c02,c03,c04\n0,2000-01-01,13:00,916.5,bad\n1,2000-01-02,14:00,-9999,21.0\n")
    df = read_csv_inferred(spark, folder)
    types = dict(df.dtypes)
    assert types["index"] == "int" and types["c03"] == "double" and types["c04"] == "string"
    assert types["c02"] == "string"
    assert [r.c02 for r in df.orderBy("index").collect()] == ["13:00", "14:00"]
