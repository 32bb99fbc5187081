"""obsflow: weather-station observation analytics on Apache Spark.

The package turns raw station exports, per-year CSV files and archived topic
messages into typed observations, validity-filtered summaries, profiles and
audits.  Every job is a DataFrame transform, so the same code serves batch
tables and Structured Streaming queries.

Layout:

* ``obsflow.schema``     -- field lists and schemas shared by all jobs
* ``obsflow.functions``  -- column expressions (numbers, JSON, CSV, text)
* ``obsflow.sources``    -- table, file and topic readers
* ``obsflow.operators``  -- DataFrame -> DataFrame transforms
* ``obsflow.sinks``      -- file, topic, console and HTTP writers
* ``obsflow.streaming``  -- streaming jobs and their runner
* ``obsflow.plans``      -- ready-made jobs that read a folder of tables
"""

__version__ = "0.1.0"
