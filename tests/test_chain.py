"""The chain from exports to the dashboard against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from obsflow.plans import streams
from obsflow.schema import RAW_COLUMNS, SUMMARY_COLUMNS
from obsflow.sources.tables import read_table
from obsflow.streaming.chain import DashboardChain
from tests.conftest import data_dir
from tests.test_climate import day, number

MEASURES = ("press_station_mb", "press_max_mb", "press_min_mb", "humid_pct", "temp_max_c", "temp_min_c")


def expected(rows) -> dict:
    groups = defaultdict(list)
    for r in rows:
        values = [number(r[m]) for m in MEASURES]
        if day(r.obs_day) and all(v is not None and v > -1000 for v in values):
            groups[r.state_code or "", r.obs_day[:4]].append((*values, r.station_id or ""))
    out = {}
    for key, found in groups.items():
        stp, smax, smin, humid, tmax, tmin, stations = zip(*found)
        out[key] = fmean(stp), max(smax), min(smin), fmean(humid), max(tmax), min(tmin), len(set(stations))
    return out


def check(table, rows) -> None:
    wanted = expected(rows)
    got = {(r.state, r.year): [float(r[c]) for c in SUMMARY_COLUMNS] for r in table.collect()}
    assert got.keys() == wanted.keys()
    for key, (*values, stations) in wanted.items():
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(got[key], values)), key
        assert abs(got[key][-1] - stations) <= max(2, 0.15 * stations)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_export(spark, name):
    folder = data_dir(name)
    check(streams.replay_export_to_dashboard(spark, folder), read_table(spark, folder, "weather_raw").collect())


def test_years_one_by_one_with_a_restart(spark, tmp_path):
    """Made-up order: the later year comes first, and the chain stops in between."""
    raw = read_table(spark, data_dir("sf0.01"), "weather_raw")
    late, early, none = (raw.where(F.col("obs_day").startswith(y)) for y in ("2015", "2003", "x"))
    odd = raw.limit(3).withColumn("obs_day", F.element_at(F.array(F.lit(None), F.lit("2015-02-30"), F.lit("2015")), (F.col("index") % 3 + 1).cast("int")))
    odd = odd.select("index", *RAW_COLUMNS)
    chain = DashboardChain(spark, str(tmp_path))
    chain.start()
    chain.add(late.union(odd))
    chain.catch_up()
    assert all(q.isActive for q in chain.queries)
    check(chain.dashboard(), late.collect())
    chain.stop()
    # Added while nothing runs.
    chain.add(early)
    again = DashboardChain(spark, str(tmp_path))
    again.start()
    try:
        again.catch_up()
        check(again.dashboard(), late.union(early).collect())
        again.add(none)
        again.add(late.limit(5))
        again.catch_up()
        check(again.dashboard(), late.union(early).union(late.limit(5)).collect())
    finally:
        again.stop()
    assert {r["index"] for r in spark.read.parquet(chain.rejected).collect()} == {r["index"] for r in odd.collect()}
    sent = spark.read.parquet(chain.messages.path)
    assert sent.count() == late.count() + early.count() + 5
    assert {r.partition for r in sent.select("partition").distinct().collect()} == {3, 15}
