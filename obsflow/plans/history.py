"""Batch job that merges all observation sources into one table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import KEY, TEXTS, all_rows, observation_history
from ..schema import MEASURES
from ..session import run_folder
from ..sinks.layout import balance_for_write
from ..sources.tables import read_table
from .export import RAW
from .messages import MESSAGES
from .yearly_files import yearly_lines

log = logging.getLogger(__name__)


def build_observation_history(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per station, date and hour from export, files and topic.

    A new run folder gets the table by year under ``usable=true`` and the
    unusable rows, with source, position and reason, under ``usable=false``.
    """
    rows = all_rows(read_table(spark, folder, RAW), yearly_lines(spark, folder), read_table(spark, folder, MESSAGES))
    merged = observation_history(rows).withColumns({"usable": F.col("reason").isNull(), "year": F.year("date")})
    path = run_folder(spark, "observation-history")
    balance_for_write(merged, ["usable", "year"]).write.partitionBy("usable", "year").parquet(path)
    stored = spark.read.schema(merged.schema).parquet(path)
    log.info("unusable rows are in %s/usable=false", path)
    return stored.where("usable").select(*KEY, *MEASURES, *TEXTS, "source", "copies")
