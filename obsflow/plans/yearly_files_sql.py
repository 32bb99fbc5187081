"""DuckDB SQL stating what the yearly-file jobs return, for tests.

Statements read the views ``weather_raw``, ``yearly_csv_lines`` and
``weather_messages``.
"""

from ..schema import OBS_FIELDS

_HEADER = ",".join(OBS_FIELDS)

INGEST_RECONCILIATION = f"""
WITH years AS (
  SELECT CAST(y AS VARCHAR) AS "year", CAST(y % 1000 AS INTEGER) AS "partition"
  FROM range(2000, 2022) t(y)
), raw AS (
  SELECT CAST(year(TRY_CAST(obs_day AS DATE)) AS VARCHAR) AS "year", count(*) AS raw_rows
  FROM weather_raw
  WHERE regexp_full_match(obs_day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  GROUP BY 1
), lines AS (
  SELECT regexp_extract(file_name, '(^|/)exports/([0-9]+)/', 2) AS "year",
         regexp_replace(line, '\\r$', '') AS line, line_no
  FROM yearly_csv_lines
), files AS (
  SELECT "year", count(*) AS file_rows FROM lines
  WHERE line_no > 0 AND trim(line) <> '' AND line <> '{_HEADER}' AND "year" <> ''
  GROUP BY 1
), msgs AS (
  SELECT "partition", count(*) AS messages FROM weather_messages
  WHERE topic = 'weather_obs' GROUP BY 1
)
SELECT y."year",
       coalesce(raw_rows, 0)::BIGINT AS raw_rows,
       coalesce(file_rows, 0)::BIGINT AS file_rows,
       coalesce(messages, 0)::BIGINT AS messages,
       coalesce(raw_rows, 0) = coalesce(file_rows, 0) AND coalesce(file_rows, 0) = coalesce(messages, 0)
         AS consistent
FROM years y
LEFT JOIN raw r ON r."year" = y."year"
LEFT JOIN files f ON f."year" = y."year"
LEFT JOIN msgs m ON m."partition" = y."partition"
"""
