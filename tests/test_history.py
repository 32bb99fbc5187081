"""The merged observation table and the pressure alerts against plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from decimal import Decimal

import pytest

from obsflow.operators.history import observation_history
from obsflow.plans import history, streams
from obsflow.schema import ENVELOPE_SCHEMA, EXPORT_FIELDS, MEASURES, OBS_FIELDS
from obsflow.sources.tables import read_table
from obsflow.sources.topics import Topic
from obsflow.streaming import jobs
from obsflow.streaming.runner import await_all, final_state, read_batches
from tests.conftest import data_dir

NUMERAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")


def is_date(text) -> bool:
    try:
        return bool(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")) and bool(dt.date.fromisoformat(text))
    except ValueError:
        return False


def usable(row: dict) -> bool:
    clock = re.fullmatch("([01][0-9]|2[0-3]):[0-5][0-9]", row.get("hour") or "")
    return bool(is_date(row.get("date")) and clock and row.get("station_code"))


def payload(value) -> dict:
    try:
        parsed = json.loads(bytes(value or b"").decode(), parse_constant=lambda name: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return {}
    return parsed if isinstance(parsed, dict) else {}


def source_rows(spark, folder):
    """(order, source, fields) of every row of the three sources."""
    for r in read_table(spark, folder, "weather_raw").collect():
        yield (0, r[0]), "raw", dict(zip(EXPORT_FIELDS, r[1:]))
    for r in read_table(spark, folder, "yearly_csv_lines").where("line_no > 0").collect():
        line = r.line.removesuffix("\r")
        if line.strip(" "):
            yield (1, r.file_name, r.line_no), "file", dict(zip(OBS_FIELDS, next(csv.reader([line]))))
    for r in read_table(spark, folder, "weather_messages").where("topic = 'weather_obs'").collect():
        yield (2, r.timestamp, r.partition, r.offset), "message", payload(r.value)


def number(text):
    text = (text or "").strip(" ")
    return float(text) if NUMERAL.fullmatch(text) and float(text) != -9999 else None


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_history(spark, name):
    folder = data_dir(name)
    best, copies, total = {}, {}, 0
    for order, source, row in source_rows(spark, folder):
        total += 1
        if usable(row):
            key = (row["station_code"], row["date"], row["hour"])
            copies[key] = copies.get(key, 0) + 1
            best[key] = max(best.get(key, (order, source, row)), (order, source, row), key=lambda x: x[0])
    got = {(r.station_code, str(r.date), r.hour): r for r in history.build_observation_history(spark, folder).collect()}
    assert got.keys() == best.keys() and got
    for key, (_, source, row) in best.items():
        r = got[key]
        assert (r.source, r.copies) == (source, copies[key])
        assert [r[m] for m in MEASURES] == [number(row.get(m)) for m in MEASURES]
        assert [r[c] for c in ("region", "state", "station", "height")] == [row.get(c) or None for c in ("region", "state", "station", "height")]
    rows = history.all_rows(*[read_table(spark, folder, t) for t in ("weather_raw", "yearly_csv_lines", "weather_messages")])
    merged = observation_history(rows)
    assert merged.selectExpr("sum(copies)").first()[0] == total
    assert merged.where("reason is not null and position is null").count() == 0


def test_alerts_of_a_topic(spark):
    folder = data_dir("sf0.01")
    last = {}
    for order, source, row in source_rows(spark, folder):
        if source == "message" and usable(row):
            key = (row["station_code"], dt.datetime.fromisoformat(f"{row['date']}T{row['hour']}"))
            last[key] = max(last.get(key, (order, "")), (order, row.get("stp") or ""))
    stp = {k: Decimal(t.strip(" ")) for k, (_, t) in last.items() if NUMERAL.fullmatch(t.strip(" ")) and Decimal(t.strip(" ")) > -1000}
    earlier = {(s, t): stp.get((s, t - dt.timedelta(hours=3))) for s, t in stp}
    expected = {(*k, float(e - stp[k])) for k, e in earlier.items() if e is not None and e - stp[k] > 6}
    got = {(r.station_code, r.observed_at, r.fall) for r in streams.pressure_fall_alerts(spark, folder).collect()}
    assert got == expected and got


def test_alerts_are_withdrawn_after_a_restart(spark, tmp_path):
    """Made-up readings of two stations, the later ones first."""

    def send(*readings):
        rows = [
            (None, json.dumps({"station_code": s, "date": d, "hour": h, "stp": p}).encode(), "weather_obs", 0, n, dt.datetime(2026, 1, 1, 0, n), 0)
            for n, s, d, h, p in readings
        ]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        topic = Topic("weather_obs", path=f"{tmp_path}/topic")
        await_all([jobs.stream_pressure_alerts(spark, topic, f"{tmp_path}/checkpoint", f"{tmp_path}/out", console=False)])
        state = final_state(read_batches(spark, f"{tmp_path}/out"), ["station_code", "observed_at"])
        return sorted((r.station_code, r.fall) for r in state.where("is_alert").collect())

    assert send((1, "A", "2001-01-01", "01:00", "990.0"), (2, "B", "2001-01-01", "01:00", "990.0")) == []
    # Exactly 6.0 is no alert; the pair spans New Year.
    assert send((3, "A", "2000-12-31", "22:00", "996.1"), (4, "B", "2000-12-31", "22:00", "996.0")) == [("A", 6.1)]
    assert send((5, "A", "2001-01-01", "01:00", "NaN"), (6, "B", "2000-12-31", "22:00", " 997 ")) == [("B", 7.0)]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
