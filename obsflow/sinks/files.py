"""CSV folder writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.files import EXACT_CSV, ROUND_TRIP_READ
from ..sources.folders import new_run, newest_runs
from .layout import balance_for_write

# A file is read back by one task, since its cells may hold line breaks.
FILE_ROWS = {"maxRecordsPerFile": 1_000_000}

# Folder column of the per-year layout; the year itself stays in the files.
YEAR_FOLDER = "year_folder"
# Folder of one writing run inside a year folder.
RUN_FOLDER = "run"
# Folder name Spark gives rows whose year is null.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def export_csv(df: DataFrame, folder: str) -> None:
    """The whole table as one folder of headed CSV, columns in table order.

    Text is written exactly: no trimming, doubled quotes, empty text as
    ``""`` and null as an empty cell.  The folder must not exist yet.
    """
    df.write.mode("errorifexists").options(**EXACT_CSV, **FILE_ROWS).csv(folder, header=True)


def split_by_year(
    df: DataFrame, folder: str, key: str = "year", rebalance: bool = True
) -> str:
    """One headed CSV folder per key value, the key column kept in the files.

    Each call adds its rows under ``year_folder=<year>/run=<id>/`` and
    deletes nothing: for readers (``read_year_folders``) the newest run of a
    year replaces the earlier ones, so only the years written are replaced
    and the others keep their files.  Rows with a null key get a folder of
    their own.  With ``rebalance`` Spark's adaptive execution evens out file
    sizes per year, splitting a year that holds most rows and merging small
    ones (a salted hash when adaptive execution is off).  ``update_year_table``
    makes the result a table that any reader sees right.  Returns the run id.
    """
    run = new_run()
    out = df.withColumn(YEAR_FOLDER, F.col(key)).withColumn(RUN_FOLDER, F.lit(run))
    if rebalance:
        out = balance_for_write(out, [YEAR_FOLDER])
    (
        out.write.mode("append")
        .options(**EXACT_CSV, **FILE_ROWS)
        .partitionBy(YEAR_FOLDER, RUN_FOLDER)
        .csv(folder, header=True)
    )
    return run


def read_year_folders(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The newest run of every year folder, read back with ``schema``."""
    runs = list(newest_runs(spark, folder, YEAR_FOLDER, RUN_FOLDER).values())
    if not runs:
        return spark.createDataFrame([], schema)
    df = (
        spark.read.options(**ROUND_TRIP_READ)
        .option("basePath", folder)
        .schema(schema)
        .csv(runs, header=True)
    )
    return df.select(*schema.fieldNames())


def update_year_table(spark: SparkSession, table: str, folder: str, schema: StructType) -> DataFrame:
    """The catalog table ``table`` with the newest run of every year under ``folder``.

    The table is created when it does not exist.  Its partitions point at the
    runs, so a year written again by ``split_by_year`` replaces the earlier rows
    of that year for everyone who reads the table, and other years stay as they
    are.  Nothing is deleted or moved.
    """
    text = lambda value: "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    options = ", ".join(f"{text(k)} {text(v)}" for k, v in {**ROUND_TRIP_READ, "header": "true"}.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {YEAR_FOLDER} string) USING csv "
        f"OPTIONS ({options}) PARTITIONED BY ({YEAR_FOLDER}) LOCATION {text(folder)}"
    )
    for year, path in newest_runs(spark, folder, YEAR_FOLDER, RUN_FOLDER).items():
        partition = f"PARTITION ({YEAR_FOLDER} = {text(year)})"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION {text(path)}")
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {text(path)}")
    return spark.table(table)
