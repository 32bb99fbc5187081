"""Grouping rows before a write partitioned by key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balance_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows arranged so that each key's folder gets well-sized files.

    With adaptive execution on (Spark's default), the ``rebalance`` hint
    splits a key that holds a large share of the rows over several tasks
    and merges small ones.  Without it, rows are hashed on the keys plus a
    salt drawn from the row itself, so no key lands in a single task.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return df.hint("rebalance", *keys)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    return df.repartition(n, *[F.col(k) for k in keys], salt)
