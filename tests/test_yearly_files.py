"""Yearly-file jobs against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import io
import json
import os

import pytest

from obsflow.plans import yearly_files
from obsflow.schema import OBS_FIELDS
from obsflow.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


def _python_rows(spark, folder):
    rows = {}
    for r in read_table(spark, folder, "yearly_csv_lines").collect():
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 0 or line.strip() == "":
            continue
        fields = next(csv.reader(io.StringIO(line)))
        rows[(r.file_name, r.line_no)] = tuple(
            fields[i] if i < len(fields) else None for i in range(len(OBS_FIELDS))
        )
    return rows


@pytest.mark.parametrize("scale", SCALES)
def test_read_yearly_files(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.file_name, r.line_no): tuple(r[2:]) for r in yearly_files.read_yearly_files(spark, folder).collect()}
    assert got == _python_rows(spark, folder)


@pytest.mark.parametrize("scale", SCALES)
def test_publish_yearly_files(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = []
    for fields in _python_rows(spark, folder).values():
        year = fields[-1]
        if year is None or not year.strip().lstrip("+-").isdigit():
            continue
        expected.append(("weather_obs", int(year) % 1000, dict(zip(OBS_FIELDS, fields))))
    got = [(r.topic, r.partition, json.loads(r.value))
           for r in yearly_files.publish_yearly_files(spark, folder).collect()]
    def key(t):
        return (t[0], t[1], json.dumps(t[2], sort_keys=True))

    assert sorted(got, key=key) == sorted(expected, key=key)
    assert all(list(v.keys()) == list(OBS_FIELDS) for _, _, v in got)


@pytest.mark.parametrize("scale", SCALES)
def test_reconciliation_flags(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = yearly_files.ingest_reconciliation(spark, folder).collect()
    assert [r.year for r in sorted(rows)] == [str(y) for y in range(2000, 2022)]
    for r in rows:
        assert r.consistent == (r.raw_rows == r.file_rows == r.messages)


@pytest.mark.parametrize("scale", SCALES)
def test_published_messages_summarise_like_their_rows(spark, scale):
    from pyspark.sql import functions as F

    from obsflow.operators.csv_lines import parse_lines, route_rows
    from obsflow.operators.observations import parse_observations
    from obsflow.functions.numbers import whole_number
    from obsflow.operators.summary import state_year_summary

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = parse_lines(read_table(spark, folder, "yearly_csv_lines"))
    envelopes = route_rows(rows).where("topic = 'weather_obs'").select("value")
    fields = ("state", "year", "station_code", "stp", "smax", "smin", "hmdy", "tmax", "tmin")
    via_messages = state_year_summary(parse_observations(envelopes, fields, keep=()), -1.0, exact=True)
    kept = rows.where(whole_number(F.col("year")).isNotNull())
    direct = state_year_summary(kept.select(*fields), -1.0, exact=True)
    assert sorted(via_messages.collect(), key=repr) == sorted(direct.collect(), key=repr)


def test_fields_are_found_by_header_name(spark):
    """Made-up lines of three files; one has other columns in another order."""
    from obsflow.operators.csv_lines import HEADER, parse_lines

    lines = spark.createDataFrame(
        [("a.csv", 0, HEADER), ("a.csv", 1, "2000-01-01,01:00,7"),
         ("b.csv", 0, HEADER + "\r"), ("b.csv", 1, "2001-01-01,,\r"),
         ("c.csv", 0, "note,\"hour\",date,stp\r"), ("c.csv", 1, '"x,y",02:00,2002-01-01,\r'), ("c.csv", 2, "z,03:00")],
        "file_name string, line_no long, line string",
    )
    rows = parse_lines(lines).orderBy("file_name", "line_no").select("date", "hour", "prcp", "stp").collect()
    assert [tuple(r) for r in rows] == [
        ("2000-01-01", "01:00", "7", None), ("2001-01-01", "", "", None), ("2002-01-01", "02:00", None, ""), (None, "03:00", None, None),
    ]


def test_long_quoted_fields(spark):
    """A made-up line with one field of 40,000 characters, commas and quotes."""
    from obsflow.operators.csv_lines import parse_lines

    name = 'a,"b" ' * 6_667
    line = "2000-01-01,00:00,1,\"" + name.replace('"', '""') + '",,x'
    lines = spark.createDataFrame([("exports/2000/a.csv", 1, line)], "file_name string, line_no long, line string")
    row = parse_lines(lines).first()
    assert (row.prcp, row.stp, row.smax, row.smin, row.gbrd) == ("1", name, "", "x", None)
