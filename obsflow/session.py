"""Session helpers: where jobs keep their checkpoints and intermediate tables.

Jobs that cut lineage or run streams need a folder every executor can reach.
That folder comes from the session's ``spark.checkpoint.dir`` (or the
checkpoint folder set on the SparkContext).  Only a local-mode session may
fall back to a fresh folder of its own, which it then registers as the
checkpoint folder for the rest of the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises on a cluster session without one, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="obsflow-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/obsflow/{name}-{uuid.uuid4().hex}"



def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs no recomputation of earlier
    steps.  The file sizes also tell the optimizer how large the table is, so
    that it broadcasts the table only below the session's size threshold.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
