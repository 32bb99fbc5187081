"""The whole way from station exports to the dashboard, as streams that keep running.

Exports are split into yearly CSV files.  One stream publishes their rows as
messages, a second keeps the summary and publishes it after each micro-batch,
and a third merges the published summaries into the dashboard table.  Each has
a checkpoint, and files and messages are read from sinks that record what they
hold, so a chain that was stopped goes on without losing or repeating a row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.dates import try_date
from ..functions.json import to_json_object
from ..operators.observations import route_partition
from ..operators.prepare import prepare_export
from ..schema import DASHBOARD_TOPIC, LENIENT_FLOOR, OBS_FIELDS, OBS_SCHEMA, OBS_TOPIC, RAW_COLUMNS, RAW_INDEX
from ..sinks.files import RUN_FOLDER, YEAR_FOLDER, split_by_year
from ..sinks.topics import publish_stream
from ..sources.files import stream_csv_text
from ..sources.folders import make_folder
from ..sources.topics import Topic
from .jobs import latest_dashboard_version, stream_dashboard_upsert, stream_summary_to_topic
from .runner import CONTINUOUSLY

#: The yearly files with the folders that they lie in.
FILE_SCHEMA = StructType([*OBS_SCHEMA, StructField(YEAR_FOLDER, StringType()), StructField(RUN_FOLDER, StringType())])
#: Files of a micro-batch: what is done again after a failure.
BATCH_FILES = 10_000


def row_messages(rows: DataFrame) -> DataFrame:
    """One message per observation row, for the partition of its year; missing fields are empty texts."""
    filled = rows.select(*[F.coalesce(c, F.lit("")).alias(c) for c in OBS_FIELDS])
    return filled.select(F.encode(to_json_object(OBS_FIELDS), "UTF-8").alias("value"), route_partition(F.col("year")).alias("partition"))


class DashboardChain:
    """Yearly files, messages, running summary and dashboard table under one folder.

    Start it, add exports at any time, and stop it when no more are wanted.  A
    new object on the same folder goes on where the last one stopped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, floor: float = LENIENT_FLOOR,
        trigger: Mapping[str, object] = CONTINUOUSLY, max_files: int = BATCH_FILES,
    ):
        self.spark, self.folder, self.floor, self.trigger, self.max_files = spark, folder.rstrip("/"), floor, trigger, max_files
        self.files, self.rejected = f"{self.folder}/files", f"{self.folder}/rejected"
        self.messages = Topic(OBS_TOPIC, path=f"{self.folder}/messages")
        self.summaries = Topic(DASHBOARD_TOPIC, path=f"{self.folder}/summaries")
        self.queries: list[StreamingQuery] = []

    def add(self, raw: DataFrame) -> None:
        """Splits the rows of an export into the yearly files, from which they are published.

        Rows without a real ``YYYY-MM-DD`` date have no year; they are appended
        to the ``rejected`` table, whole and with their index.
        """
        raw = raw.select(RAW_INDEX, *RAW_COLUMNS)
        dated = try_date("obs_day").isNotNull()
        split_by_year(prepare_export(raw.where(dated)), self.files)
        raw.where(~dated).write.mode("append").parquet(self.rejected)

    def start(self) -> None:
        """Starts all streams; they wait for files and run until ``stop``."""
        for path in (self.files, self.messages.path, self.summaries.path):
            make_folder(self.spark, path)
        checkpoint = lambda name: f"{self.folder}/checkpoints/{name}"
        rows = stream_csv_text(self.spark, self.files, FILE_SCHEMA, max_files_per_trigger=self.max_files, keep_empty=True)
        self.queries = [
            publish_stream(row_messages(rows), self.messages, checkpoint("messages"), trigger=dict(self.trigger)),
            stream_summary_to_topic(self.spark, self.messages, self.summaries, checkpoint("summary"), self.floor, trigger=self.trigger),
            stream_dashboard_upsert(self.spark, self.summaries, f"{self.folder}/dashboard", checkpoint("dashboard"), trigger=self.trigger),
        ]

    def catch_up(self) -> None:
        """Waits until everything added so far is in the dashboard table; raises if a stream failed."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Ends all streams, whatever they have done so far."""
        for query in self.queries:
            query.stop()

    def dashboard(self) -> DataFrame | None:
        """The newest version of the dashboard table, values as text; None before the first."""
        return latest_dashboard_version(self.spark, f"{self.folder}/dashboard")
