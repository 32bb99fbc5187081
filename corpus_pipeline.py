"""From raw documents to training batches.

Each stage is a function of (session, documents, data folder).  It works on
all that the stage before kept; ``run`` writes every stage's result to the
shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.llm import queries
from obsflow.session import written
from obsflow.sources.tables import read_table

STAGES = [
    ("toxicity", queries.keep_civil),
    ("line_dedup", queries.keep_own_lines),
    ("near_duplicates", queries.keep_distinct),
    ("decontamination", queries.keep_uncontaminated),
    ("packing", queries.pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, deduplicate and decontaminate ``documents``, then pack them into batches."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
