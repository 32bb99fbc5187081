"""Ready-made jobs over a folder of tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` (``weather_raw``, ``yearly_csv_lines``,
``weather_messages``, each stored as ``<name>.parquet``) and returns its
result.  Jobs that write (CSV folders, topic archives, quarantine tables,
streams) write under the session's checkpoint folder and return what they
wrote, read back.
"""
