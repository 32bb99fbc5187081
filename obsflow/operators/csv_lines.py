"""Per-year CSV files held as text lines (``file_name, line_no, line``).

Line 0 of each file is its header.  Blank lines are skipped and a trailing
carriage return is not data.  Every other line is one row; each line is
split on its own, so the work spreads over any number of tasks however
large a file is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.csv import field_count, parse_csv_line, split_fields, strip_line_end
from ..functions.json import to_json_object
from ..schema import OBS_FIELDS, OBS_TOPIC
from ..session import written
from .observations import route_partition

HEADER = ",".join(OBS_FIELDS)
# Topic of rows whose year cannot route them.
REJECTED_TOPIC = f"{OBS_TOPIC}_rejected"


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after each file's header, without line ends."""
    text = strip_line_end(F.col("line"))
    return lines.select("file_name", "line_no", text.alias("line")).where(
        (F.col("line_no") > 0) & (F.trim(F.col("line")) != "")
    )


def unusual_headers(lines: DataFrame, names: Sequence[str] = OBS_FIELDS) -> DataFrame:
    """Files whose line 0 does not name the fields in their usual order.

    ``places`` has the place of each field in such a file, 0 for the first and
    -1 for a field that the file lacks; ``width`` is its number of fields.
    """
    first = lines.where(F.col("line_no") == 0).select(
        "file_name", F.replace(strip_line_end(F.col("line")), F.lit('"'), F.lit("")).alias("header")
    )
    held = F.split("header", ",", -1)
    places = F.array(*[(F.array_position(held, name) - 1).cast("int") for name in names])
    return first.where(F.col("header") != ",".join(names)).select("file_name", places.alias("places"), F.size(held).alias("width"))


def parse_lines(lines: DataFrame, names: Sequence[str] = OBS_FIELDS) -> DataFrame:
    """One row per data line: ``file_name``, ``line_no`` and the text fields.

    Line 0 of a file names its fields.  An empty field is ``""``; a field
    missing from a short line or from the file is null.  A header line inside
    a file is an ordinary row.
    """
    headers = written(unusual_headers(lines, names), "headers")
    width = headers.agg(F.max("width")).first()[0]
    if not width:
        return _parse_by_position(lines, names)
    # Only the lines of files with another order pass through the second parse.
    columns = [f"_{i}" for i in range(width)]
    moved = _parse_by_position(lines.join(headers.select("file_name"), "file_name", "left_semi"), columns)
    fields = F.array(*columns)
    named = moved.join(headers, "file_name").select(
        "file_name", "line_no",
        *[F.when(F.col("places")[i] >= 0, F.get(fields, F.col("places")[i])).alias(name) for i, name in enumerate(names)],
    )
    usual = lines.join(headers.select("file_name"), "file_name", "left_anti")
    return _parse_by_position(usual, names).union(named)


def _parse_by_position(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    # The parse sits in a generator: filters on parsed fields then stay
    # above it instead of being pushed down and re-parsing each line.
    parsed = F.struct(
        parse_csv_line(F.col("line"), names).alias("_fields"),
        field_count(F.col("line")).alias("_n"),
    )
    data = data_lines(lines).select("file_name", "line_no", F.inline(F.array(parsed)))
    return data.select(
        "file_name", "line_no", *split_fields(F.col("_fields"), F.col("_n"), names)
    )


def route_rows(rows: DataFrame) -> DataFrame:
    """Parsed rows as messages, with the file and line they come from.

    A row whose year is a whole number goes to the observation topic, in the
    partition year mod 1000; its value is the JSON object of the 27 fields in
    order, missing fields as JSON null.  Other rows, such as repeated header
    lines, go to ``REJECTED_TOPIC``.
    """
    partition = route_partition(F.col("year"))
    return rows.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(to_json_object(OBS_FIELDS, keep_nulls=True), "UTF-8").alias("value"),
        F.when(partition.isNull(), REJECTED_TOPIC).otherwise(OBS_TOPIC).alias("topic"),
        F.coalesce(partition, F.lit(0)).alias("partition"),
        "file_name", "line_no",
    )


def file_year(file_name: str = "file_name"):
    """The year folder of a file named ``exports/<year>/...``."""
    y = F.regexp_extract(F.col(file_name), r"(^|/)exports/([0-9]+)/", 2)
    return F.when(y != "", y)


def file_data_rows(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Data lines per file year, not counting headers, blanks or copies of
    the header line."""
    data = data_lines(lines).where(F.col("line") != header)
    return data.groupBy(file_year().alias("year")).agg(
        F.count(F.lit(1)).alias("file_rows")
    )
