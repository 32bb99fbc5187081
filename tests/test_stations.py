"""Jobs that compare or follow stations, against plain Python over the test tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re
from collections import defaultdict
from decimal import Decimal
from statistics import fmean

import pytest

from obsflow.operators.daily_climate import DailyClimate
from obsflow.operators.neighbours import near_sites, neighbour_outliers
from obsflow.plans import messages, streams
from obsflow.schema import ENVELOPE_SCHEMA
from obsflow.sources.tables import read_table
from obsflow.sources.topics import Topic
from obsflow.streaming import jobs
from obsflow.streaming.runner import await_all, final_state, read_batches
from tests.conftest import data_dir
from tests.test_climate import NUMERAL, day
from tests.test_history import payload

HOUR = dt.timedelta(hours=1)


def latest(rows) -> dict:
    """(station, time) to the fields of the observation sent last."""
    found = {}
    for r in rows:
        f = payload(r.value)
        if r.topic == "weather_obs" and f.get("station_code") and day(f.get("date")) and re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d", f.get("hour") or ""):
            key = f["station_code"], dt.datetime.fromisoformat(f"{f['date']}T{f['hour']}")
            found[key] = max(found.get(key, ((), {})), ((r.timestamp, r.partition, r.offset), f), key=lambda x: x[0])
    return {key: f for key, (_, f) in found.items()}


def exact(text) -> Decimal | None:
    text = (text or "").strip(" ")
    return Decimal(text) if NUMERAL.fullmatch(text) else None


def known(text) -> float | None:
    value = exact(text)
    return None if value is None or value <= -1000 else float(value)


def daily(rows) -> dict:
    days = defaultdict(list)
    for (station, time), f in latest(rows).items():
        days[station, time.date()].append(f)
    out = {}
    for key, found in days.items():
        value = lambda fn, m: (lambda v: fn(v) if v else None)([x for x in (known(f.get(m)) for f in found) if x is not None])
        out[key] = (len(found), value(max, "tmax"), value(min, "tmin"), value(fmean, "temp"), value(math.fsum, "prcp"), value(fmean, "stp"), value(max, "gust"))
    return out


def assert_close(got: dict, expected: dict) -> None:
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (key, got[key], values)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_daily_climate(spark, name):
    folder = data_dir(name)
    rows = read_table(spark, folder, "weather_messages").collect()
    assert_close({(r[0], r[1]): r[2:] for r in messages.maintain_daily_climate(spark, folder).collect()}, daily(rows))


def send(spark, *readings):
    """Made-up messages: (minute of arrival, fields)."""
    rows = [
        (None, json.dumps(fields).encode(), "weather_obs", 0, n, dt.datetime(2026, 1, 1, n // 60, n % 60), 0) for n, fields in readings
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_daily_climate_is_corrected_and_can_repeat_a_batch(spark, tmp_path):
    at = lambda hour, **measures: {"station_code": "A", "date": "2001-05-01", "hour": hour, **measures}
    first = send(spark, (1, at("01:00", tmax="9", prcp="1")), (5, at("02:00", tmax="30")), (3, at("03:00", tmax="x")))
    late = send(spark, (2, at("02:00", tmax="99")), (6, at("01:00", tmax="-9999")), (7, {**at("01:00", tmax="4"), "date": "2002-05-01"}))
    table = lambda: {(r.station_code, str(r.date)): r[2:] for r in DailyClimate(spark, str(tmp_path)).table().collect()}
    assert table() == {}
    DailyClimate(spark, str(tmp_path)).update("1", first)
    assert table() == {("A", "2001-05-01"): (3, 30, None, None, 1, None, None)}
    for batch in ("2", "1", "2", "1"):
        DailyClimate(spark, str(tmp_path)).update(batch, late if batch == "2" else first)
        # The correction at 01:00 has no measures; the one at 02:00 was sent before the reading it repeats.
        assert table() == {("A", "2001-05-01"): (3, 30, None, None, None, None, None), ("A", "2002-05-01"): (1, 4, None, None, None, None, None)}


def km(a, b) -> float:
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def outliers(rows) -> dict:
    """Neighbours, least difference and verdict of each reading, from every pair of readings."""
    readings, by_station = {}, defaultdict(list)
    for key, f in latest(rows).items():
        stp, lat, lon = (exact(f.get(c)) for c in ("stp", "latitude", "longitude"))
        if None not in (stp, lat, lon) and stp > -1000:
            readings[key] = stp, (float(lat), float(lon))
            by_station[key[0]].append(stp)
    middle = {s: sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2] for s, v in by_station.items()}
    near = defaultdict(list)
    for (station, time), (stp, place) in readings.items():
        near[time.date()].append((station, time, 2 * stp - middle[station], place))
    expected = {}
    for (station, time), (stp, place) in readings.items():
        departure = 2 * stp - middle[station]
        around = [x for d in (-1, 0, 1) for x in near[time.date() + dt.timedelta(d)] if abs(x[1] - time) <= 3 * HOUR and x[0] != station]
        met = [(s, abs(x - departure)) for s, _, x, p in around if km(place, p) <= 100]
        if met:
            least = min(x for _, x in met)
            expected[station, str(time)] = float(stp), len({s for s, _ in met}), float(least / 2), least > 20
    return expected


def by_reading(rows) -> dict:
    got = {(r.station_code, f"{r.date} {r.hour}:00"): r[3:] for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_neighbour_outliers(spark, name):
    folder = data_dir(name)
    got = by_reading(messages.neighbour_outliers(spark, folder).collect())
    assert got or name == "odd"
    assert_close(got, outliers(read_table(spark, folder, "weather_messages").collect()))


def moving_stations(spark):
    """Made-up readings of stations that move between places, some out of reach, and some without pressure or place."""
    pick = random.Random(5)
    places = [(f"{pick.uniform(-1, 1):.3f}", f"{pick.uniform(-1, 1):.3f}") for _ in range(12)]
    sent = []
    for n in range(900):
        lat, lon = places[pick.randrange(12)] if n % 3 else places[n % 7]
        time = {"date": f"1970-01-0{pick.randrange(1, 4)}", "hour": f"{pick.randrange(24):02d}:{pick.choice(('00', '30'))}"}
        stp = pick.choice((None, "", "-9999", "x")) if n % 20 == 0 else f"{pick.uniform(900, 990):.1f}"
        sent.append((n, {"station_code": f"s{n % 7}", **time, "stp": stp, "latitude": None if n % 31 == 0 else lat, "longitude": lon}))
    return send(spark, *sent)


def test_neighbours_of_moving_stations_count_once(spark):
    sent = moving_stations(spark)
    expected = outliers(sent.collect())
    assert len({stations for _, stations, *_ in expected.values()}) > 3
    assert_close(by_reading(neighbour_outliers(sent).collect()), expected)


def test_neighbours_are_compared_where_they_meet(spark):
    """Meetings grow with the readings nearby, so they are counted without being shuffled."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = neighbour_outliers(moving_stations(spark))
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]
    assert_close(by_reading(rows), outliers(moving_stations(spark).collect()))


def test_near_sites_around_the_globe(spark):
    """Made-up places at the poles, the date line and the edges of the distance."""
    places = [(lat, lon) for lat in (-90, -89.6, -0.3, 0, 0.89, 0.91, 45, 45.5, 89.7) for lon in (-180, -179.4, -90, 0, 0.6, 1.1, 179.5)]
    table = spark.createDataFrame([(f"s{i}", float(lat), float(lon)) for i, (lat, lon) in enumerate(places)], "station_code string, lat double, lon double")
    got = {(r.station_code, r.near_station_code) for r in near_sites(table).collect()}
    assert got == {(f"s{i}", f"s{j}") for i, a in enumerate(places) for j, b in enumerate(places) if i != j and km(a, b) <= 100}


def silences(times: dict) -> set:
    out = set()
    for station, seen in times.items():
        seen = sorted(seen)
        out |= {(station, a, b, (b - a) / HOUR) for a, b in zip(seen, seen[1:]) if b - a > 24 * HOUR}
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_station_outages(spark, name):
    folder = data_dir(name)
    times = defaultdict(set)
    for station, time in latest(read_table(spark, folder, "weather_messages").collect()):
        times[station].add(time)
    assert set(map(tuple, streams.station_outages(spark, folder).collect())) == silences(times)


def test_outages_shrink_split_and_vanish_across_restarts(spark, tmp_path):
    """Made-up observations of one station; each wave is a run of its own."""
    times = set()

    def arrive(*stamps):
        readings = [(n, {"station_code": "A", "date": s[:10], "hour": s[11:]}) for n, s in enumerate(stamps)]
        send(spark, *readings).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        times.update(map(dt.datetime.fromisoformat, stamps))
        topic = Topic("weather_obs", path=f"{tmp_path}/topic")
        await_all([jobs.stream_station_outages(spark, topic, f"{tmp_path}/checkpoint", str(tmp_path), console=False)])
        emitted = read_batches(spark, f"{tmp_path}/outages")
        state = final_state(emitted, ["station_code", "last_seen"]).where("back_at IS NOT NULL")
        assert {(r.last_seen, r.back_at) for r in state.collect()} == {x[1:3] for x in silences({"A": times})}
        return emitted.count()

    arrive("2001-01-10T00:00", "2001-01-01T00:00")
    arrive("2001-01-05T12:30")
    before = arrive("2001-01-11T00:00", "2001-01-02T00:00", "2001-01-02T00:01")
    assert arrive("2001-01-05T12:30", "2001-01-10T12:00") == before
    arrive("2001-01-03T00:00", "2001-01-04T00:00", "2001-01-05T00:00")
    arrive("2000-12-01T00:00", "2001-02-01T00:00")
