"""Console output of micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.summary import stringify


def show_batch(df: DataFrame, batch_id: int, num_rows: int | None = None, folder: str = "") -> None:
    """Prints one micro-batch like Spark's console sink, every row of it.

    Set ``num_rows`` for batches of any size: only so many rows reach the
    driver, and a line says how many there are and that ``folder`` has them.
    """
    total = df.count()
    shown = total if num_rows is None else min(num_rows, total)
    print("-" * 43)
    print(f"Batch: {batch_id}")
    print("-" * 43)
    stringify(df).show(max(1, shown), truncate=False)
    if shown < total:
        print(f"{shown} of {total} rows; all of them are in {folder}")


def console_stream(df: DataFrame, output_mode: str, num_rows: int = 20):
    """Spark's console sink, for interactive use.

    It brings each whole micro-batch to the driver before printing; jobs use
    ``show_batch`` from ``foreachBatch`` instead.
    """
    return (
        df.writeStream.outputMode(output_mode)
        .format("console")
        .option("numRows", num_rows)
        .option("truncate", "false")
        .start()
    )
