"""The physical plans have the shape large inputs need."""

from __future__ import annotations

import contextlib
import io

from obsflow.plans import export, messages, yearly_files


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_parses_once_and_prunes(spark, sf001):
    plan = _plan(messages.state_year_summary(spark, sf001))
    assert plan.count("from_json(") == 1
    assert "EqualTo(topic,weather_obs)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert read and all("key:" not in r and "timestamp" not in r for r in read)
    assert all("value:binary" in r and "topic:string" in r for r in read)
    assert plan.count("Exchange (") == 1
    assert "partial_avg" in plan
    assert "Python" not in plan


def test_exact_summary_combines_before_shuffle(spark, sf001):
    plan = _plan(messages.state_year_summary_exact(spark, sf001))
    assert plan.count("from_json(") == 1
    assert "partial_count(distinct" in plan or "partial_count(" in plan
    assert "Python" not in plan


def test_csv_lines_parse_once(spark, sf001):
    plan = _plan(yearly_files.read_yearly_files(spark, sf001))
    assert plan.count("from_csv(") == 1
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,0)]" in plan


def test_day_filter_reaches_scan(spark, sf001):
    plan = _plan(export.rows_on_day(spark, sf001))
    assert "EqualTo(obs_day,2003-05-07)" in plan


def test_offset_range_reaches_scan(spark, sf001):
    plan = _plan(messages.topic_offset_range(spark, sf001))
    for f in ("EqualTo(topic,weather_obs)", "EqualTo(partition,0)", "LessThan(offset,100)"):
        assert f in plan


def test_archive_partition_filters_prune_folders(spark, sf001):
    import tempfile

    from pyspark.sql import functions as F

    from obsflow.sinks.topics import archive_messages
    from obsflow.sources.tables import read_table
    from obsflow.sources.topics import Topic, read_topic

    path = tempfile.mkdtemp(prefix="archive-plan-") + "/topics"
    archive_messages(read_table(spark, sf001, "weather_messages"), path)
    df = read_topic(spark, Topic("weather_obs", path=path)).where(F.col("partition") == 8)
    plan = _plan(df)
    line = next(x for x in plan.splitlines() if x.startswith("PartitionFilters"))
    assert "partition" in line and "8" in line and "weather_obs" in line
    assert df.count() == read_table(spark, sf001, "weather_messages").where(
        "topic = 'weather_obs' AND partition = 8").count()


def test_both_floors_convert_measures_once(spark, sf001):
    plan = _plan(messages.filter_drop_counts(spark, sf001))
    assert plan.count("RLIKE") <= 6
