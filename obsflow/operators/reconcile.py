"""Ingest reconciliation: the same year counted at each hop of the ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import try_date, year_text
from ..schema import OBS_TOPIC, PARTITION_MODULUS
from .csv_lines import file_data_rows


def ingest_reconciliation(
    spark: SparkSession,
    raw: DataFrame,
    lines: DataFrame,
    messages: DataFrame,
    first_year: int = 2000,
    last_year: int = 2021,
    modulus: int = PARTITION_MODULUS,
) -> DataFrame:
    """Per year: rows in the raw export, data rows in the year's files and
    messages in the year's topic partition, and whether all three agree.

    Each side is aggregated to one row per year before the joins, so the
    joins only ever see a few dozen rows.
    """
    years = spark.range(first_year, last_year + 1).select(
        F.col("id").cast("string").alias("year"),
        F.pmod(F.col("id"), F.lit(modulus)).cast("int").alias("partition"),
    )
    raw_rows = raw.groupBy(year_text(try_date("obs_day")).alias("year")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    file_rows = file_data_rows(lines)
    msgs = (
        messages.where(F.col("topic") == OBS_TOPIC)
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    out = (
        years.join(raw_rows, "year", "left")
        .join(file_rows, "year", "left")
        .join(msgs, "partition", "left")
        .select(
            "year",
            F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
            F.coalesce("file_rows", F.lit(0)).cast("long").alias("file_rows"),
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        )
    )
    same = (F.col("raw_rows") == F.col("file_rows")) & (F.col("file_rows") == F.col("messages"))
    return out.withColumn("consistent", same)
