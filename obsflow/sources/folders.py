"""Choosing among versioned output folders by their names."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def new_run() -> str:
    """A run id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_runs(spark: SparkSession, folder: str, key: str, run: str) -> dict[str, str]:
    """For each ``<key>=<value>`` folder under ``folder``, the path of its
    newest ``<run>=<id>`` subfolder (ids sort by creation time).

    Read from the file listing only; no data is scanned.  A missing folder
    has no runs.
    """
    try:
        files = spark.read.format("text").load(folder).inputFiles()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return {}
        raise
    pattern = re.compile(rf"/{re.escape(key)}=([^/]*)/{re.escape(run)}=([^/]*)/")
    newest: dict[str, str] = {}
    for path in files:
        m = pattern.search(path)
        if m and m.group(2) > newest.get(m.group(1), ""):
            newest[m.group(1)] = m.group(2)
    base = folder.rstrip("/")
    return {value: f"{base}/{key}={value}/{run}={rid}" for value, rid in sorted(newest.items())}


def make_folder(spark: SparkSession, path: str) -> None:
    """Creates a folder, and those above it, where there is none yet.

    A stream can only watch a folder that exists.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(place)
