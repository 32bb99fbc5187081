"""The dashboard table: the latest summary snapshot per state and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import parse_fields
from ..schema import SUMMARY_COLUMNS

SUMMARY_KEYS = ("state", "year")
SUMMARY_TYPES = {c: "double" for c in SUMMARY_COLUMNS[:-1]} | {"No_Station": "bigint"}


def parse_snapshots(messages: DataFrame, order_col: str = "offset") -> DataFrame:
    """Summary messages (JSON objects of nine text fields) as text columns,
    with the column that orders them in the topic."""
    return parse_fields(
        messages,
        F.col("value").cast("string"),
        (*SUMMARY_KEYS, *SUMMARY_COLUMNS),
        keep=(order_col,),
    )


def latest_per_key(snapshots: DataFrame, order_col: str = "offset") -> DataFrame:
    """The latest snapshot row per state and year, typed.

    Earlier snapshots are replaced, never summed.  ``max_by`` keeps one
    candidate per key and task, so a key with many snapshots stays cheap.
    """
    fields = [c for c in SUMMARY_COLUMNS]
    latest = snapshots.groupBy(*SUMMARY_KEYS).agg(
        F.max_by(F.struct(*fields), F.col(order_col)).alias("_s")
    )
    return latest.select(
        *SUMMARY_KEYS,
        *[F.col(f"_s.{c}").cast(SUMMARY_TYPES[c]).alias(c) for c in fields],
    )


def merge_snapshots(table: DataFrame | None, batch: DataFrame, order_col: str) -> DataFrame:
    """The dashboard table after merging one batch of snapshot rows."""
    rows = batch if table is None else table.unionByName(batch)
    fields = [c for c in SUMMARY_COLUMNS]
    latest = rows.groupBy(*SUMMARY_KEYS).agg(
        F.max_by(F.struct(*fields, F.col(order_col).alias("_o")), F.col(order_col)).alias("_s")
    )
    return latest.select(
        *SUMMARY_KEYS, *[F.col(f"_s.{c}").alias(c) for c in fields],
        F.col("_s._o").alias(order_col),
    )
