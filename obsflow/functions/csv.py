"""Splitting CSV lines into text fields.

Lines are split with Spark's own CSV parser (``from_csv``): commas inside
double quotes do not split, and doubled quotes inside a quoted field become
one.  ``from_csv`` reads an empty field as null, so the number of fields on
the line is counted separately: a field the line has is ``""`` when empty,
and only a field beyond the end of a short line is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import text_struct

# A quoted CSV field, or the part of one up to a doubled quote.
_QUOTED = '"[^"]*"'
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def strip_line_end(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, ignoring commas inside quotes."""
    bare = F.regexp_replace(line, _QUOTED, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def parse_csv_line(line: Column, names: Sequence[str]) -> Column:
    """The CSV fields of a line without CR as a struct of text, by position."""
    return F.from_csv(line, text_struct(names).simpleString(), _CSV_OPTIONS)


def split_fields(parsed: Column, n_fields: Column, names: Sequence[str]) -> list[Column]:
    """One text column per name from a parsed line and its field count.

    ``parsed`` and ``n_fields`` should be columns computed once per line
    (``parse_csv_line`` and ``field_count``) so that the line is parsed once
    whatever the number of fields.
    """
    return [
        F.when(F.lit(i) < n_fields, F.coalesce(parsed.getField(name), F.lit(""))).alias(name)
        for i, name in enumerate(names)
    ]
