"""Temperature reports against plain Python over the test tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict
from statistics import fmean, median

import pytest

from obsflow.plans import export, messages
from obsflow.sources.tables import read_table

NUMERAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")


def number(text):
    text = (text or "").strip(" ")
    return float(text) if NUMERAL.fullmatch(text) else None


def day(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "") else None
    except ValueError:
        return None


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def observations(spark, folder):
    """(row, fields) of each weather_obs message that is a JSON object."""
    for row in read_table(spark, folder, "weather_messages").where("topic = 'weather_obs'").collect():
        try:
            fields = json.loads(bytes(row.value or b"").decode())
        except ValueError:
            continue
        if isinstance(fields, dict):
            yield row, fields


def test_monthly_anomalies(spark, folder):
    last = {}
    for r in sorted(read_table(spark, folder, "weather_raw").collect(), key=lambda r: r["index"]):
        if r.station_id and r.obs_time_utc and day(r.obs_day):
            last[r.station_id, r.obs_day, r.obs_time_utc] = number(r.air_temp_c)
    months = defaultdict(list)
    for (station, date, _), t in last.items():
        if t is not None and t != -9999:
            months[station, date[:7]].append(t)
    years = defaultdict(list)
    for (station, month), values in months.items():
        years[station, month[5:]].append(fmean(values))
    got = {(r.station_id, r.month): r for r in export.monthly_temperature_anomalies(spark, folder).collect()}
    assert got.keys() == months.keys()
    for (station, month), values in months.items():
        row, normal = got[station, month], years[station, month[5:]]
        assert (row.readings, row.normal_years) == (len(values), len(normal))
        assert math.isclose(row.mean_temp, fmean(values), abs_tol=1e-9)
        assert math.isclose(row.anomaly, fmean(values) - fmean(normal), abs_tol=1e-9)


def test_heat_waves(spark, folder):
    highest = defaultdict(dict)
    for _, f in observations(spark, folder):
        date, t = day(f.get("date")), number(f.get("tmax"))
        if f.get("state") and date and t is not None and t > -1000:
            highest[f["state"]][date] = max(t, highest[f["state"]].get(date, t))
    expected = set()
    for state, days in highest.items():
        ordered = sorted(days.values())
        limit = ordered[-(-9 * len(ordered) // 10) - 1]
        run = []
        for date in [*sorted(d for d, t in days.items() if t > limit), dt.date.max]:
            if run and date != run[-1] + dt.timedelta(1):
                if len(run) >= 3:
                    expected.add((state, run[0], run[-1], len(run), max(days[d] for d in run), limit))
                run = []
            run.append(date)
    assert set(map(tuple, messages.heat_waves(spark, folder).collect())) == expected


def test_late_arrivals(spark, folder):
    times = defaultdict(list)
    for row, f in observations(spark, folder):
        if f.get("year") is not None:
            times[row.partition, f["year"]].append(row.timestamp)
    got = {(r.partition, r.year): r for r in messages.late_arrivals(spark, folder).collect()}
    assert got.keys() == times.keys()
    for key, seen in times.items():
        lags = [(t - min(seen)).total_seconds() for t in seen]
        late = [x for x in lags if x > 6 * 3600]
        row = got[key]
        assert (row.messages, row.late_messages) == (len(lags), len(late))
        assert math.isclose(row.max_lag_seconds, max(lags), abs_tol=1e-6)
        assert (row.mean_late_lag_seconds is None) == (not late)
        assert not late or math.isclose(row.mean_late_lag_seconds, fmean(late), abs_tol=1e-6)


def test_predicted_temperatures(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = {r["index"]: r.predicted_temp for r in export.predict_hourly_temperature(spark, folder).collect()}
    earlier, wanted = [], {}
    for r in read_table(spark, folder, "weather_raw").select("index", "obs_day", "air_temp_c").collect():
        t = number(r.air_temp_c)
        if day(r.obs_day) and r.obs_day >= "2018":
            wanted[r["index"]] = None if t == -9999 else t
        elif day(r.obs_day) and t is not None and t != -9999:
            earlier.append(t)
    assert got.keys() == wanted.keys() and all(math.isfinite(t) for t in got.values())
    error = median(abs(got[i] - t) for i, t in wanted.items() if t is not None)
    assert error <= median(abs(median(earlier) - t) for t in wanted.values() if t is not None) / 2
