"""Console output of streams and headerless CSV folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from obsflow.schema import ENVELOPE_SCHEMA, OBS_FIELDS
from obsflow.sinks.console import console_stream
from obsflow.sources.files import stream_csv_text
from obsflow.sources.topics import Topic
from obsflow.streaming import jobs
from obsflow.streaming.runner import BatchRecorder, await_all, read_batches, run_until_caught_up

from . import golden


def test_summary_stream_prints_each_batch_as_text(spark, capsys):
    root = tempfile.mkdtemp(prefix="console-")
    for wave in (0, 1):
        spark.createDataFrame(golden.envelopes(wave), ENVELOPE_SCHEMA).coalesce(1).write.parquet(
            f"{root}/topic/wave={wave}")
    topic = Topic("weather_obs", path=f"{root}/topic")
    await_all([jobs.stream_summary_update(spark, topic, f"{root}/cp", f"{root}/out",
                                          floor=-1.0, max_per_trigger=1)])
    out = capsys.readouterr().out
    assert "Batch: 0" in out and "Batch: 1" in out
    assert "|SP   |2000|960.0" in out
    assert "|ES   |2021|1010.0" in out


def test_spark_console_sink_option(spark, capsys):
    src = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    q = console_stream(src.select(F.col("value")), "append", num_rows=3)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert q.exception() is None


def test_headerless_folder_reads_first_line_as_data(spark):
    folder = tempfile.mkdtemp(prefix="noheader-")
    # A made-up observation line, written without a header.
    line = ",".join(["2000-01-01", "00:00"] + ["1"] * 24 + ["2000"])
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write(line + "\n" + line + "\n")
    rows = stream_csv_text(spark, folder, header=False)
    out = tempfile.mkdtemp(prefix="noheader-out-")
    run_until_caught_up(rows.select(*OBS_FIELDS), "append", f"{out}/cp", BatchRecorder(f"{out}/rows"))
    got = read_batches(spark, f"{out}/rows").collect()
    assert len(got) == 2 and all(r.date == "2000-01-01" and r.year == "2000" for r in got)


def test_every_changed_group_is_printed(spark, capsys):
    from obsflow.sinks.console import show_batch

    groups = spark.range(50).selectExpr("id + 1000 AS year", "id AS n")
    show_batch(groups, 3)
    out = capsys.readouterr().out
    assert all(f"|{year}|" in out for year in range(1000, 1050)) and "rows;" not in out
    show_batch(groups, 4, 20, "/some/folder")
    assert "20 of 50 rows; all of them are in /some/folder" in capsys.readouterr().out
