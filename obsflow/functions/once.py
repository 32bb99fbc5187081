"""Evaluating expensive expressions once per row.

Catalyst substitutes a projected expression wherever a later filter or
projection uses it, and pushes filters towards the scan.  For costly
expressions (parsers, regexes) that means evaluating them several times,
possibly in a scan stage with few tasks.  Expressions produced by a
generator are different: filters on its output stay above it and its
outputs are plain columns.  ``select_once`` emits the expressions through
``inline`` over a one-element array, so each is computed once per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, keep: Sequence[str], exprs: Mapping[str, Column]) -> DataFrame:
    """``keep`` columns and the named expressions, each evaluated once per row."""
    row = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(row)))
