"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from obsflow.functions.csv import field_count, parse_csv_line, split_fields
from obsflow.functions.json import parse_fields
from obsflow.functions.numbers import is_missing, numeral, whole_number
from obsflow.functions.text import display_text, encode_text
from obsflow.operators.topic_audit import malformed_messages


def test_numeral(spark):
    cases = {
        "-9999": -9999.0, "21.4": 21.4, " 21.4": 21.4, ".5": 0.5, "1.": 1.0, "+3": 3.0,
        "-0.5": -0.5, "007": 7.0, "NaN": None, "nan": None, "21,4": None, "---": None,
        "": None, "1e5": None, "Infinity": None, "0x1F": None, "1.5d": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.x for r in df.select("v", numeral("v").alias("x")).collect()}
    assert got == cases


def test_whole_number(spark):
    cases = {"12": 12, " -3 ": -3, "1.0": None, "99999999999999999999": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.x for r in df.select("v", whole_number("v").alias("x")).collect()}
    assert got == cases


def test_is_missing(spark):
    cases = {None: True, "": True, "NaN": True, "nan": True, " ": False, "-9999": False, "NAN": False}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.m for r in df.select("v", is_missing(F.col("v")).alias("m")).collect()}
    assert got == cases


LINES = [
    'a,b,c',
    'a,,c',
    ',,',
    'a,"b,c",d',
    '"he said ""hi""",x,y',
    '"",x,',
    'only',
    'a,b',
    'a,b,c,d,e',
    'VILA SOLI ,"PONTE FIGUÁRATU, CAMPO",q',
    'x,"a ""quoted"", and, commas",z',
]


def test_split_fields_matches_python_csv(spark):
    names = ["f0", "f1", "f2"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "i int, line string")
    line = F.col("line")
    staged = df.select("i", parse_csv_line(line, names).alias("p"), field_count(line).alias("n"))
    got = {r[0]: tuple(r[1:]) for r in staged.select("i", *split_fields(F.col("p"), F.col("n"), names)).collect()}
    for i, s in enumerate(LINES):
        fields = next(csv.reader(io.StringIO(s)))
        expected = tuple(fields[k] if k < len(fields) else None for k in range(3))
        assert got[i] == expected, (s, got[i], expected)


# Made-up payloads for the test, including deliberately broken ones.
PAYLOADS = [
    (1, b'{"date": "2000-01-01", "year": "2000", "stp": "916.0"}'),
    (2, b'{"Date": "x", "year": null}'),
    (3, b'{"date": "2011-0'),
    (4, b"[]"),
    (5, b'"a string"'),
    (6, b"null"),
    (7, b""),
    (8, None),
    (9, b"\x00\x1f\x8b\x08"),
    (10, b"{}"),
    (11, b'{"stp": 916.50, "date": "caf\\u00e9"}'),
    (12, b"oops"),
]


def test_parse_fields(spark):
    df = spark.createDataFrame(PAYLOADS, "id int, value binary")
    out = parse_fields(df, F.col("value").cast("string"), ("date", "year", "stp"), keep=("id",))
    got = {r.id: (r.date, r.year, r.stp) for r in out.collect()}
    assert got[1] == ("2000-01-01", "2000", "916.0")
    assert got[2] == (None, None, None)
    assert got[11][0] == "café" and float(got[11][2]) == 916.5
    for i in (3, 4, 5, 6, 7, 8, 9, 10, 12):
        assert got[i] == (None, None, None), i
    assert len(got) == len(PAYLOADS)


def test_malformed_classification(spark):
    rows = [("weather_obs", 0, i, None, v) for i, v in PAYLOADS]
    rows += [
        ("weather_obs", 1, 0, None, b"\xff\xfe{}"),
        ("weather_obs", 1, 1, None, b"5"),
        ("weather_obs", 1, 2, None, b'{"a": 1}'),
        ("weather_demo", 0, 0, b"key", '{"station":"São"}'.encode("latin-1")),
        ("weather_demo", 0, 1, b"key", b"\xe9"),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    got = {(r.topic, r.partition, r.offset): r.reason for r in malformed_messages(df).collect()}
    def obs(p, o):
        return ("weather_obs", p, o)

    assert got == {
        obs(0, 3): "not_json", obs(0, 4): "not_object", obs(0, 5): "not_object",
        obs(0, 6): "not_object", obs(0, 7): "not_json", obs(0, 8): "null_value",
        obs(0, 9): "not_json", obs(0, 10): "no_fields", obs(0, 12): "not_json",
        obs(1, 0): "not_json", obs(1, 1): "not_object", obs(1, 2): "no_fields",
        ("weather_demo", 0, 1): "not_json",
    }


def test_text_encoding(spark):
    df = spark.createDataFrame([("a–é😀",), (None,)], "s string")
    got = [r.b for r in df.select(encode_text("s", "ISO-8859-1", replacement="?").alias("b")).collect()]
    assert got == [b"a?\xe9?", None]
    raw = spark.createDataFrame([(b"ok\xe9",), (None,)], "v binary")
    shown = [r.t for r in raw.select(display_text("v").alias("t")).collect()]
    assert shown == ["ok�", None]


def test_malformed_dates_fail_in_either_mode(spark):
    import pytest

    from obsflow.functions.dates import parse_date

    ok = spark.createDataFrame([("2003-05-07",), (None,)], "d string")
    assert [str(r.x) for r in ok.select(parse_date("d").alias("x")).collect()] == ["2003-05-07", "None"]
    bad = spark.createDataFrame([("2003-5-7x",)], "d string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="malformed date"):
                bad.select(parse_date("d")).collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")
