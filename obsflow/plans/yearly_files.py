"""Batch jobs over the per-year CSV files (``yearly_csv_lines``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.csv_lines import REJECTED_TOPIC, parse_lines, route_rows
from ..operators.reconcile import ingest_reconciliation as reconcile
from ..schema import ENVELOPE_SCHEMA, OBS_TOPIC
from ..session import run_folder
from ..sinks.topics import archive_messages
from ..sources.tables import read_table
from .export import RAW
from .messages import MESSAGES

LINES = "yearly_csv_lines"

log = logging.getLogger(__name__)


def yearly_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the per-year CSV files."""
    return read_table(spark, folder, LINES)


def read_yearly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of the yearly files as 27 text fields."""
    return parse_lines(yearly_lines(spark, folder))


def publish_yearly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each yearly-file row published as JSON to its year's partition.

    One pass writes messages and rejected rows to a topic archive; the
    published messages are returned as read back from it.
    """
    path = f"{run_folder(spark, 'publish')}/topics"
    archive_messages(route_rows(read_yearly_files(spark, folder)), path)
    schema = StructType([*ENVELOPE_SCHEMA, StructField("file_name", StringType()), StructField("line_no", LongType())])
    archived = spark.read.schema(schema).parquet(path)
    rejected = archived.where(F.col("topic") == REJECTED_TOPIC)
    first = rejected.select("file_name", "line_no").orderBy("file_name", "line_no").limit(5).collect()
    if first:
        where = ", ".join(f"{r.file_name}:{r.line_no}" for r in first)
        log.warning("%d rows not published (year not a whole number), e.g. %s; all in topic %s of %s",
                    rejected.count(), where, REJECTED_TOPIC, path)
    sent = archived.where(F.col("topic") == OBS_TOPIC)
    return sent.select("topic", "partition", F.col("value").cast("string").alias("value"))


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: raw rows, yearly-file rows and topic messages compared."""
    return reconcile(
        spark,
        read_table(spark, folder, RAW),
        yearly_lines(spark, folder),
        read_table(spark, folder, MESSAGES),
    )
