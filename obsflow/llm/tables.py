"""Adding computed columns to tables, in batches that bound memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows whose texts a Python worker unpacks at a time, which bounds its memory.
SLICE_ROWS = 500


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE_ROWS``."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def add_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
) -> DataFrame:
    """Append columns computed from Arrow batches, one value per row.

    ``schema`` is a DDL string with the new columns.  A column of ``df`` whose
    name equals a new one (in any case) is readable in ``compute`` and is
    replaced in the result.
    """
    new = T.StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            columns = [batch.column(n) for n in names] + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, names + new.names)

    return df.mapInArrow(run, T.StructType(kept + new.fields))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null is the empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
