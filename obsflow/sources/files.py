"""CSV file readers for the station export and the per-year files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schema import OBS_SCHEMA

# Options that keep text exactly as written: doubled quotes inside quoted
# fields, no trimming of leading or trailing spaces.
EXACT_CSV = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Reading back what ``export_csv`` wrote: an unquoted empty cell is null and
# a quoted empty cell ("") is empty text.  Spark maps both to null unless the
# null marker is text that never occurs in the data, such as NUL.
# Cells may hold line breaks, so lines cannot be read on their own.
ROUND_TRIP_READ = {**EXACT_CSV, "nullValue": "\u0000", "multiLine": "true"}


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """A headed CSV with column types inferred from the values.

    The timestamp format is fixed so that times such as ``13:00`` stay text
    instead of becoming timestamps on today's date.
    """
    return (
        spark.read.options(**EXACT_CSV)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(paths, header=True, inferSchema=True, timestampFormat="yyyy-MM-dd HH:mm:ss")
    )


def read_csv_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = OBS_SCHEMA,
    header: bool = True,
    keep_empty: bool = False,
) -> DataFrame:
    """Headed CSV files read by position as text fields.

    Empty cells are null; with ``keep_empty`` a quoted empty cell stays
    empty text, so files written by ``export_csv`` read back exactly.
    """
    opts = ROUND_TRIP_READ if keep_empty else EXACT_CSV
    return spark.read.options(**opts).schema(schema).csv(paths, header=header)


def stream_csv_text(
    spark: SparkSession,
    folder: str,
    schema: StructType = OBS_SCHEMA,
    header: bool = True,
    max_files_per_trigger: int | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """New CSV files of a folder as a stream of positional text fields.

    The first line of each file is its header when ``header`` is set; a
    header line later in a file is an ordinary data row.  ``keep_empty`` reads
    files written by ``export_csv`` or ``split_by_year`` exactly.
    """
    reader = spark.readStream.options(**(ROUND_TRIP_READ if keep_empty else EXACT_CSV)).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.csv(folder, header=header)
