"""The golden messages through the batch and streaming summaries."""

from __future__ import annotations

import os
import tempfile

import pytest

from obsflow.operators import summary
from obsflow.operators.observations import parse_observations
from obsflow.schema import ENVELOPE_SCHEMA
from obsflow.sources.topics import Topic
from obsflow.streaming import jobs
from obsflow.streaming.runner import BatchRecorder, await_all, read_batches

from . import golden

SUMMARY_FIELDS = ("state", "year", "station_code", "stp", "smax", "smin", "hmdy", "tmax", "tmin")


def _obs(spark, fields):
    msgs = spark.createDataFrame(golden.envelopes(), ENVELOPE_SCHEMA)
    return parse_observations(msgs, fields, keep=())


def test_records_per_year(spark):
    got = {r.year: r.No_Records for r in summary.records_per_year(_obs(spark, ("date", "year"))).collect()}
    assert got == golden.RECORDS_PER_YEAR


@pytest.mark.parametrize("floor", [-1.0, -1000.0])
@pytest.mark.parametrize("exact", [True, False])
def test_summary_both_floors(spark, floor, exact):
    out = summary.state_year_summary(_obs(spark, SUMMARY_FIELDS), floor, exact=exact)
    assert out.columns == ["state", "year", "Avg_atm_p", "Max_air_p", "Min_air_p",
                           "Avg_Humidity", "Max_temp", "Min_temp", "No_Station"]
    got = {(r[0], r[1]): tuple(r[2:]) for r in out.collect()}
    assert got == golden.SUMMARY[floor]


def _archive_in_waves(spark, folder):
    for wave in (0, 1):
        spark.createDataFrame(golden.envelopes(wave), ENVELOPE_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/wave={wave}")


def test_stream_emissions_per_batch(spark):
    root = tempfile.mkdtemp(prefix="golden-")
    _archive_in_waves(spark, f"{root}/topic")
    topic = Topic("weather_obs", path=f"{root}/topic")
    await_all([
        jobs.stream_summary_update(spark, topic, f"{root}/cp-u", f"{root}/update",
                                   floor=-1.0, console=False, max_per_trigger=1),
        jobs.stream_summary_complete(spark, topic, f"{root}/cp-c", f"{root}/complete",
                                     floor=-1000.0, console=False, max_per_trigger=1),
    ])
    for name, expected, floor in (("update", golden.UPDATE_EMITS, -1.0),
                                  ("complete", golden.COMPLETE_EMITS, -1000.0)):
        rows = read_batches(spark, f"{root}/{name}").collect()
        emitted = {}
        for r in rows:
            emitted.setdefault(r.batch_id, set()).add(r.state)
        assert emitted == expected, name
        last = {(r.state, r.year): (r.Avg_atm_p, r.Max_air_p, r.Min_air_p, r.Avg_Humidity,
                                    r.Max_temp, r.Min_temp, r.No_Station)
                for r in rows if r.batch_id == max(expected)}
        for key, want in last.items():
            assert want == golden.SUMMARY[floor][key]
    assert os.path.isdir(f"{root}/cp-u/commits")


def test_generic_group_aggregates(spark):
    from obsflow.operators.observations import valid_rows

    valid = valid_rows(_obs(spark, SUMMARY_FIELDS), -1.0)
    keys = ("year", "state")
    avg = {(r.state): r.a for r in summary.group_avg(valid, keys, {"a": "stp"}).collect()}
    mx = {(r.state): r.m for r in summary.group_max(valid, keys, {"m": "smax"}).collect()}
    mn = {(r.state): r.m for r in summary.group_min(valid, keys, {"m": "tmin"}).collect()}
    st = {(r.state): r.n for r in summary.group_approx_distinct(valid, keys, {"n": "station_code"}).collect()}
    for (state, year), want in golden.SUMMARY[-1.0].items():
        assert (avg[state], mx[state], mn[state], st[state]) == (want[0], want[1], want[5], want[6])


def test_exact_station_count_on_a_stream(spark):
    root = tempfile.mkdtemp(prefix="golden-exact-")
    _archive_in_waves(spark, f"{root}/topic")
    from obsflow.sources.topics import subscribe
    from obsflow.streaming.runner import BatchRecorder, run_until_caught_up

    topic = Topic("weather_obs", path=f"{root}/topic")
    stream = parse_observations(subscribe(spark, topic, max_per_trigger=1), SUMMARY_FIELDS, keep=())
    out = summary.state_year_summary(stream, -1000.0, exact=True)
    run_until_caught_up(out, "complete", f"{root}/cp", BatchRecorder(f"{root}/out"))
    rows = read_batches(spark, f"{root}/out").collect()
    last = {(r.state, r.year): r.No_Station for r in rows if r.batch_id == 1}
    assert last == {k: v[6] for k, v in golden.SUMMARY[-1000.0].items()}


def test_shards_must_be_disjoint(spark):
    topic = Topic("weather_obs", path=tempfile.mkdtemp(prefix="shards-"))
    with pytest.raises(ValueError):
        jobs.stream_sharded_counts(spark, topic, "/unused", "/unused", shards={1: [0, 1], 2: [1, 2]})


class _CrashAfterWrite(BatchRecorder):
    """Writes batch 1, then fails once, as a driver lost before the commit."""

    crashed = False

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if batch_id == 1 and not _CrashAfterWrite.crashed:
            _CrashAfterWrite.crashed = True
            raise RuntimeError("lost after writing batch 1")


def test_replayed_batch_is_counted_once(spark):
    from obsflow.sources.topics import subscribe
    from obsflow.streaming.runner import final_state, run_until_caught_up

    root = tempfile.mkdtemp(prefix="golden-replay-")
    _archive_in_waves(spark, f"{root}/topic")
    topic = Topic("weather_obs", path=f"{root}/topic")

    def query():
        stream = parse_observations(subscribe(spark, topic, max_per_trigger=1), ("date", "year"), keep=())
        return summary.records_per_year(stream)

    with pytest.raises(Exception):
        run_until_caught_up(query(), "update", f"{root}/cp", _CrashAfterWrite(f"{root}/out"))
    run_until_caught_up(query(), "update", f"{root}/cp", BatchRecorder(f"{root}/out"))
    attempts = os.listdir(f"{root}/out/batch_id=1")
    assert len([a for a in attempts if a.startswith("attempt=")]) == 2
    got = {r.year: r.No_Records for r in final_state(read_batches(spark, f"{root}/out"), ["year"]).collect()}
    assert got == golden.RECORDS_PER_YEAR
