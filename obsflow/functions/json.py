"""JSON payload parsing and building.

A payload counts only when the whole text is one JSON value by the standard:
no single quotes, bare words such as ``NaN``, raw line breaks inside strings
or text after the value.  Field names match exactly and case-sensitively;
JSON strings come back unescaped, other scalars as JSON text, absent fields
and JSON nulls as null.  A null value, invalid text or JSON, or a JSON value
that is not an object gives a row whose fields are all null, and the message
row is kept.

The parse sits in a generator, which keeps it in one place in the plan:
filters on the parsed fields stay above it instead of each re-parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import OBS_FIELDS, text_struct


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _values(text: Column, kind: str) -> Column:
    """``text`` in brackets, read as a list of ``kind``.

    Text that is one JSON value gives a list of one.  Text after the value
    makes the list invalid or longer.
    """
    listed = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit("]")))
    return F.from_json(listed, f"array<{kind}>", STRICT_JSON)


def parse_fields(
    df: DataFrame,
    text: Column,
    fields: Sequence[str] = OBS_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``keep`` columns plus one text column per JSON field of ``text``."""
    values = _values(text, text_struct(fields).simpleString())
    parsed = df.select(*keep, F.inline(F.array(F.struct(values.alias("_values")))))
    value = F.when(F.size("_values") == 1, F.get("_values", F.lit(0)))
    return parsed.select(*keep, *[value[f].alias(f) for f in fields])


def is_json(text: Column) -> Column:
    """True when ``text`` is one JSON value of any kind."""
    return F.coalesce(F.size(_values(text, "string")) == 1, F.lit(False))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object; null for non-objects or bad JSON."""
    return F.json_object_keys(text)


def json_kind(text: Column) -> Column:
    """``object``, ``array``, ``scalar``, ``null`` or null for invalid JSON."""
    v = F.try_parse_json(text)
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "VOID", "null")
        .otherwise("scalar")
    )


def to_json_object(cols: Sequence[str], keep_nulls: bool = False) -> Column:
    """One JSON object of the given columns, in order.

    Null fields are left out unless ``keep_nulls`` is set.
    """
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*[F.col(c) for c in cols]), opts)


def parse_text_map(text: Column) -> Column:
    """A flat JSON object as ``map<string,string>``; malformed input fails."""
    return F.from_json(text, "map<string,string>", {"mode": "FAILFAST"})
