"""Running streaming queries and recording what each micro-batch emits.

Micro-batch outputs are written by ``BatchRecorder`` under
``<folder>/batch_id=<n>/attempt=<id>``.  A batch replayed after a restart
gets a new attempt folder instead of overwriting the old one; readers keep
the latest attempt of each batch, so replays are never counted twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from ..sinks.console import show_batch
from ..sources.folders import new_run, newest_runs


class BatchRecorder:
    """``foreachBatch`` function that appends each micro-batch to a folder.

    ``transform`` maps the batch before it is written; with ``console`` set,
    the written batch is also printed, whole unless ``num_rows`` is given.
    """

    def __init__(
        self,
        folder: str,
        console: bool = False,
        num_rows: int | None = None,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.folder = folder
        self.console = console
        self.num_rows = num_rows
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = batch if self.transform is None else self.transform(batch)
        path = f"{self.folder}/batch_id={batch_id}/attempt={new_run()}"
        out.write.parquet(path)
        if self.console:
            # Shown from what was written: the batch is computed once, and
            # only the shown rows are read back, however large the batch.
            show_batch(out.sparkSession.read.parquet(path), batch_id, self.num_rows, path)


def read_batches(
    spark: SparkSession, folder: str, schema=None, empty_schema: StructType | None = None
) -> DataFrame:
    """All recorded micro-batches, latest attempt of each, with ``batch_id``.

    The attempts to read are chosen from the file listing, so stale
    attempts are never scanned and no join is needed.  A stream that
    emitted nothing has written no folder; with ``empty_schema`` (the
    schema of the recorded rows) that reads as an empty table.
    """
    paths = list(newest_runs(spark, folder, "batch_id", "attempt").values())
    if not paths:
        if empty_schema is None:
            raise FileNotFoundError(f"no recorded micro-batches under {folder}")
        fields = [*empty_schema.fields, StructField("batch_id", LongType(), True)]
        return spark.createDataFrame([], StructType(fields))
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.option("basePath", folder).parquet(*paths)
    return rows.withColumn("batch_id", F.col("batch_id").cast("long")).drop("attempt")


def final_state(emissions: DataFrame, keys: Sequence[str], order_col: str = "batch_id") -> DataFrame:
    """The latest emitted row per key: the final result of an update- or
    complete-mode aggregation.  Emissions are replaced, never summed."""
    values = [c for c in emissions.columns if c not in (*keys, order_col)]
    latest = emissions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(order_col)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def await_all(queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Waits until every query has stopped, without a limit unless one is given.

    When one query fails or time runs out, all are stopped and the failure
    is raised at once.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    running = list(queries)
    try:
        while running:
            # A failed query raises here; each is looked at several times a second.
            running = [q for q in running if not q.awaitTermination(POLL_S / len(running))]
            if running and deadline is not None and time.monotonic() > deadline:
                names = ", ".join(str(q.name or q.id) for q in running)
                raise TimeoutError(f"streaming queries did not finish: {names}")
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


POLL_S = 0.5

# Triggers: process everything available and stop, or run until stopped.
UNTIL_CAUGHT_UP = {"availableNow": True}
CONTINUOUSLY = {"processingTime": "0 seconds"}

# Keeps state on the executors' disks, for queries whose state outgrows their memory.
ON_DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stateful query: one for each core."""
    return max(1, spark.sparkContext.defaultParallelism)


def start_stream(
    df: DataFrame,
    output_mode: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    name: str | None = None,
    partitions: int | None = None,
    trigger: Mapping[str, object] = UNTIL_CAUGHT_UP,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Starts a query; by default it stops once everything available is done.

    With ``trigger=CONTINUOUSLY`` (or any other trigger of Spark's) it runs
    until it is stopped.  A stateful query fixes its number of state
    partitions when it first starts (later runs read it from the
    checkpoint); ``partitions`` sets it, by default ``state_partitions``.
    ``settings`` are further session settings for this query, such as
    ``ON_DISK_STATE``.  The session's own are restored once it has started.
    """
    spark = df.sparkSession
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    own = {"spark.sql.shuffle.partitions": str(partitions or state_partitions(spark)), **(settings or {})}
    before = {key: spark.conf.get(key) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run_until_caught_up(
    df: DataFrame,
    output_mode: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    timeout_s: float | None = None,
) -> None:
    """Runs one query over everything available and waits for it."""
    await_all([start_stream(df, output_mode, checkpoint, on_batch)], timeout_s)
