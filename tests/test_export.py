"""Export preparation and CSV writers."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from obsflow.operators.prepare import drop_index, prepare_export, rename_positional
from obsflow.plans import export
from obsflow.schema import EXPORT_FIELDS, OBS_FIELDS, OBS_SCHEMA, RAW_COLUMNS
from obsflow.sinks.files import NULL_FOLDER, YEAR_FOLDER, export_csv, read_year_folders, split_by_year
from obsflow.sources.files import read_csv_text
from obsflow.sources.tables import read_table


def test_drop_index_requires_the_column(spark):
    with pytest.raises(ValueError):
        drop_index(spark.createDataFrame([(1,)], "a int"))


def test_rename_is_positional(spark):
    df = spark.createDataFrame([tuple(str(i) for i in range(26))], ", ".join(f"c{i:02d} string" for i in range(26)))
    assert rename_positional(df).columns == list(EXPORT_FIELDS)
    with pytest.raises(ValueError):
        rename_positional(df.drop("c00"))


# Station names made up for the test: trailing space, quotes, commas, a
# non-Latin-1 dash, lower case, a very long name.
TRICKY = ["VILA SOLI ", 'SAY "HI", PLEASE', "BODONHA – SERRA", "lower case", "X" * 150, "", None]


def test_csv_round_trip_keeps_text_exactly(spark):
    rows = [tuple([f"2000-01-0{i + 1}"] + [None] * 20 + [name] + [None] * 4 + ["2000"]) for i, name in enumerate(TRICKY)]
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    out = tempfile.mkdtemp(prefix="csv-") + "/export"
    export_csv(df, out)
    back = read_csv_text(spark, out, OBS_SCHEMA, keep_empty=True)
    assert sorted("<null>" if r.station is None else r.station for r in back.collect()) == sorted(
        "<null>" if n is None else n for n in TRICKY)


def per_year(df):
    return {r.year: r["count"] for r in df.groupBy("year").count().collect()}


def test_split_by_year_layout_and_overwrite(spark, sf001):
    out = tempfile.mkdtemp(prefix="split-") + "/years"
    prepared = prepare_export(read_table(spark, sf001, "weather_raw"))
    split_by_year(prepared, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{out}/{YEAR_FOLDER}=*"))
    years = sorted(r.year for r in prepared.select("year").distinct().collect() if r.year)
    assert folders == sorted([f"{YEAR_FOLDER}={y}" for y in years] + [f"{YEAR_FOLDER}={NULL_FOLDER}"])
    first = glob.glob(f"{out}/{YEAR_FOLDER}=2001/run=*/*.csv")[0]
    with open(first, encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(OBS_FIELDS)
    back = read_year_folders(spark, out, export.SPLIT_SCHEMA)
    assert per_year(back) == per_year(prepared)
    # Writing 2001 again replaces only 2001, and nothing is deleted.
    before = set(glob.glob(f"{out}/**/*.csv", recursive=True))
    split_by_year(prepared.where("year = '2001'").limit(3), out)
    again = read_year_folders(spark, out, export.SPLIT_SCHEMA)
    counts = per_year(again)
    assert counts["2001"] == 3
    assert {k: v for k, v in counts.items() if k != "2001"} == {
        k: v for k, v in per_year(prepared).items() if k != "2001"}
    assert before <= set(glob.glob(f"{out}/**/*.csv", recursive=True))


def test_table_of_years_replaces_the_years_written(spark, tmp_path):
    """Made-up rows; one year is written again, with fewer of them."""
    from obsflow.sinks.files import update_year_table

    table = spark.createDataFrame([("a\nb", "2000"), ("c", "2000"), ("", "2001"), (None, None)], "name string, year string")
    folder, name = f"{tmp_path}/it's", "yearly_rows"

    def rows():
        return sorted(map(tuple, spark.table(name).select("name", "year", YEAR_FOLDER).collect()), key=str)

    try:
        split_by_year(table, folder)
        update_year_table(spark, name, folder, table.schema)
        assert rows() == sorted([("a\nb", "2000", "2000"), ("c", "2000", "2000"), ("", "2001", "2001"), (None, None, None)], key=str)
        split_by_year(spark.createDataFrame([("d", "2000"), ("e", "2002")], table.schema), folder)
        update_year_table(spark, name, folder, table.schema)
        assert rows() == sorted([("d", "2000", "2000"), ("e", "2002", "2002"), ("", "2001", "2001"), (None, None, None)], key=str)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_prepared_raw_columns_by_position(spark, sf001):
    raw = read_table(spark, sf001, "weather_raw")
    assert raw.columns[1:] == list(RAW_COLUMNS)
    prepared = prepare_export(raw, typed_date=False)
    assert prepared.columns == list(OBS_FIELDS)
    one = prepared.where(F.col("date").isNotNull()).limit(1).collect()[0]
    assert one.year == one.date[:4]


def test_partitioned_writes_spread_a_hot_key_without_adaptive_execution(spark):
    from obsflow.sinks.layout import balance_for_write

    # One made-up key holding most rows.
    df = spark.range(4000).select(
        F.when(F.col("id") < 3000, "2000").otherwise((F.col("id") % 7).cast("string")).alias("year"),
        F.col("id"),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spread = balance_for_write(df, ["year"])
        tasks = spread.where("year = '2000'").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks > 1
    assert "rebalance" in str(balance_for_write(df, ["year"])._jdf.queryExecution().logical()).lower()


def test_line_breaks_survive_csv(spark):
    """Made-up rows with line breaks, quotes and empty cells."""
    import tempfile

    from obsflow.sinks.files import export_csv, read_year_folders, split_by_year
    from obsflow.sources.files import read_csv_text

    rows = [("a\nb", "2000"), ('"x",\r\n', "2000"), ("", "2001"), (None, "2001")]
    table = spark.createDataFrame(rows, "name string, year string")
    folder = tempfile.mkdtemp(prefix="line-breaks-")
    export_csv(table, f"{folder}/whole")
    read = read_csv_text(spark, f"{folder}/whole", table.schema, keep_empty=True)
    split_by_year(table, f"{folder}/years")
    key = lambda r: (r[1], r[0] or "", r[0] is None)
    for got in (read, read_year_folders(spark, f"{folder}/years", table.schema)):
        assert sorted(map(tuple, got.collect()), key=key) == sorted(rows, key=key)
