"""DuckDB SQL stating what the message jobs return, for tests.

Each statement reads the view ``weather_messages``.  ``OBSERVATIONS``
states how a weather_obs message becomes 27 text fields; the other
statements build on it.
"""

from ..schema import MEASURES, OBS_FIELDS, SUMMARY_MEASURES

_FIELDS = ",\n       ".join(f"json_extract_string(j, '$.\"{f}\"') AS \"{f}\"" for f in OBS_FIELDS)


def _num(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim(\"{c}\"), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN CAST(trim(\"{c}\") AS DOUBLE) END"
    )


def _valid(floor: str) -> str:
    return " AND ".join(f"coalesce({_num(c)} > {floor}, false)" for c in SUMMARY_MEASURES)


# weather_obs messages as text fields: UTF-8 JSON objects, fields by exact
# name; null, non-JSON and non-object payloads give all-null fields.
OBSERVATIONS = f"""
WITH src AS (
  SELECT "partition", "offset", try(decode(value)) AS txt
  FROM weather_messages WHERE topic = 'weather_obs'
), obj AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM src
), obs AS (
  SELECT "partition", "offset",
       {_FIELDS}
  FROM obj
)"""

TYPED_OBSERVATIONS = OBSERVATIONS + f"""
SELECT "partition", "offset", "date", "hour", "state", station_code, "year",
       {", ".join(f'{_num(c)} AS "{c}"' for c in MEASURES)}
FROM obs"""


def _valid_rows(floor: str) -> str:
    return OBSERVATIONS + f"""
SELECT "partition", "offset", "state", "year", station_code,
       {", ".join(f'{_num(c)} AS "{c}"' for c in SUMMARY_MEASURES)}
FROM obs WHERE {_valid(floor)}"""


VALID_ROWS_STRICT = _valid_rows("-1")
VALID_ROWS_LENIENT = _valid_rows("-1000")

RECORDS_PER_YEAR = OBSERVATIONS + """
SELECT "year", count("date") AS No_Records FROM obs GROUP BY "year"
"""


def _summary(floor: str) -> str:
    return OBSERVATIONS + f"""
, v AS (
  SELECT "state", "year", station_code,
         {", ".join(f'{_num(c)} AS "{c}"' for c in SUMMARY_MEASURES)}
  FROM obs WHERE {_valid(floor)}
)
SELECT "state", "year", avg(stp) AS Avg_atm_p, max(smax) AS Max_air_p, min(smin) AS Min_air_p,
       avg(hmdy) AS Avg_Humidity, max(tmax) AS Max_temp, min(tmin) AS Min_temp,
       count(DISTINCT station_code) AS No_Station
FROM v GROUP BY "state", "year"
"""


STATE_YEAR_SUMMARY_EXACT = _summary("-1")
STATE_YEAR_SUMMARY_LENIENT = _summary("-1000")

STATION_YEAR_SUMMARY = OBSERVATIONS + f"""
, v AS (
  SELECT station_code, "year",
         {", ".join(f'{_num(c)} AS "{c}"' for c in SUMMARY_MEASURES)}
  FROM obs WHERE {_valid("-1")}
)
SELECT station_code, "year", avg(stp) AS Avg_atm_p, max(smax) AS Max_air_p, min(smin) AS Min_air_p,
       avg(hmdy) AS Avg_Humidity, max(tmax) AS Max_temp, min(tmin) AS Min_temp,
       count(*) AS "rows"
FROM v GROUP BY station_code, "year"
"""

FILTER_DROP_COUNTS = OBSERVATIONS + f"""
SELECT "state", "year", count(*) AS "rows",
       count(*) FILTER (WHERE {_valid("-1")}) AS kept_strict,
       count(*) FILTER (WHERE {_valid("-1000")}) AS kept_lenient
FROM obs GROUP BY "state", "year"
"""

ROUTING_CHECK = OBSERVATIONS + """
, r AS (
  SELECT "partition", "offset", "year",
         CAST(CASE WHEN regexp_full_match(trim("year"), '[+-]?[0-9]+')
              THEN ((TRY_CAST(trim("year") AS HUGEINT) % 1000) + 1000) % 1000 END AS INTEGER)
           AS expected_partition
  FROM obs
)
SELECT * FROM r WHERE expected_partition IS NULL OR expected_partition <> "partition"
"""

PARTITION_MESSAGE_COUNTS = """
SELECT topic, "partition", count(*) AS messages FROM weather_messages GROUP BY topic, "partition"
"""

PARTITION_INVENTORY = """
SELECT topic, "partition", count(*) AS messages,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp")::TIMESTAMP AS first_ts, max("timestamp")::TIMESTAMP AS last_ts,
       CAST(epoch_us(max("timestamp")) - epoch_us(min("timestamp")) AS DOUBLE) / 1e6 AS span_seconds
FROM weather_messages GROUP BY topic, "partition"
"""

COUNT_PARTITION_MESSAGES = """
SELECT "offset", row_number() OVER (ORDER BY "offset") AS n
FROM weather_messages WHERE topic = 'weather_obs' AND "partition" = 8
"""

RESENT_PAYLOADS = """
WITH c AS (
  SELECT "partition", value, count(*) AS n
  FROM weather_messages WHERE topic = 'weather_obs' AND value IS NOT NULL
  GROUP BY "partition", value
)
SELECT "partition", count(*) AS repeated_values, sum(n - 1)::BIGINT AS extra_copies
FROM c WHERE n > 1 GROUP BY "partition"
"""

RESEND_DELAYS = """
WITH c AS (
  SELECT "partition", value, count(*) AS n,
         CAST(epoch_us(max("timestamp")) - epoch_us(min("timestamp")) AS DOUBLE) / 1e6 AS delay
  FROM weather_messages WHERE topic = 'weather_obs' AND value IS NOT NULL
  GROUP BY "partition", value
)
SELECT "partition", count(*) AS resent_values, max(delay) AS max_delay_seconds,
       avg(delay) AS avg_delay_seconds
FROM c WHERE n > 1 GROUP BY "partition"
"""

TOPIC_OFFSET_RANGE = """
SELECT "offset", "key", value, "timestamp"::TIMESTAMP AS "timestamp"
FROM weather_messages
WHERE topic = 'weather_obs' AND "partition" = 0 AND "offset" >= 0 AND "offset" < 100
"""

_NAMES = ", ".join(f"'{f}'" for f in OBS_FIELDS)

# weather_obs payloads are UTF-8.  Every byte string is valid ISO-8859-1,
# and outside JSON strings its JSON is ASCII, so weather_demo payloads are
# classified from DuckDB's escaped text of the bytes: non-ASCII bytes become
# '?', and the escaped quote, apostrophe and backslash are restored.
MALFORMED_MESSAGES = f"""
WITH t AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN topic = 'weather_demo'
              THEN replace(replace(replace(
                     regexp_replace(CAST(value AS VARCHAR), '\\\\x[89A-F][0-9A-F]', '?', 'g'),
                     '\\x22', '"'), '\\x27', ''''), '\\x5C', '\\')
              ELSE try(decode(value)) END AS txt
  FROM weather_messages
), k AS (
  SELECT *, CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN octet_length(value) = 0 THEN 'not_json'
      WHEN txt IS NULL THEN 'not_json'
      WHEN NOT json_valid(txt) THEN 'not_json'
      WHEN json_type(txt::JSON) <> 'OBJECT' THEN 'not_object'
      WHEN len(list_intersect(json_keys(txt::JSON), [{_NAMES}])) = 0 THEN 'no_fields'
    END AS reason
  FROM t
)
SELECT topic, "partition", "offset", reason FROM k WHERE reason IS NOT NULL
"""
