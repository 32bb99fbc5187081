"""Jobs survive lost tasks: a separate session allows task retries."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

SCRIPT = r"""
import glob, json, os, sys
sys.path.insert(0, sys.argv[1])
from pyspark import TaskContext
from pyspark.sql import SparkSession
from obsflow.sinks.http import RecordingTransport, post_rows

class FirstAttemptFails(RecordingTransport):
    # Simulates an executor lost during the first attempt of every task.
    def post(self, url, body, headers):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return super().post(url, body, headers)

out = sys.argv[2]
spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
         .getOrCreate())
rows = [(json.dumps({"state": "SP", "n": str(i)}),) for i in range(20)]
df = spark.createDataFrame(rows, "value string").repartition(4)
post_rows(df, "http://endpoint.invalid/", FirstAttemptFails(out))
spark.stop()
"""


def test_http_sink_survives_lost_tasks():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = tempfile.mkdtemp(prefix="retries-")
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, repo, out],
        capture_output=True, text=True, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    bodies = [json.load(open(os.path.join(out, f))) for f in os.listdir(out)]
    assert sorted(int(b["n"]) for b in bodies) == list(range(20))
