"""DuckDB SQL stating what the raw-export jobs return, for tests.

Each statement reads the view ``weather_raw``.
"""

from ..schema import EXPORT_FIELDS, MEASURES, OBS_FIELDS, RAW_COLUMNS, RAW_MEASURES

_RENAMED = ",\n         ".join(f'"{r}" AS "{f}"' for r, f in zip(RAW_COLUMNS, EXPORT_FIELDS))


def _missing(c: str) -> str:
    return f"(\"{c}\" IS NULL OR \"{c}\" = '' OR \"{c}\" IN ('NaN', 'nan'))"


def _num(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim(\"{c}\"), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN CAST(trim(\"{c}\") AS DOUBLE) END"
    )


# The prepared export: index dropped, columns renamed by position, year of
# the date as text.
PREPARED = f"""
WITH prepared AS (
  SELECT {_RENAMED},
         CAST(year(CAST(CASE WHEN NOT {_missing("obs_day")} THEN obs_day END AS DATE)) AS VARCHAR) AS "year"
  FROM weather_raw
)"""

PREPARED_ROWS = PREPARED + "\nSELECT * FROM prepared"

SPLIT_RAW_BY_YEAR = PREPARED + """
SELECT CAST("date" AS DATE) AS "date", * EXCLUDE ("date") FROM prepared"""

ROWS_ON_DAY = PREPARED + "\nSELECT * FROM prepared WHERE \"date\" = '2003-05-07'"

ROWS_PER_YEAR = PREPARED + """
SELECT "year", count(*) AS "rows" FROM prepared WHERE "year" IS NOT NULL GROUP BY "year" ORDER BY "year"
"""

DISTINCT_YEARS = """
SELECT count(DISTINCT year(TRY_CAST(obs_day AS DATE))) AS years
FROM weather_raw WHERE regexp_full_match(obs_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
"""

NULL_PROFILE = PREPARED + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS nulls FROM prepared"
    for c in OBS_FIELDS
)

DISTINCT_PROFILE = PREPARED + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT CASE WHEN NOT {_missing(c)} THEN \"{c}\" END) "
    f"AS distinct_values FROM prepared"
    for c in OBS_FIELDS
)

MARKER_PROFILE = "\nUNION ALL\n".join(
    f"SELECT CAST(year(CAST(CASE WHEN NOT {_missing('obs_day')} THEN obs_day END AS DATE)) AS VARCHAR) AS \"year\", "
    f"'{c}' AS column_name, count(*) FILTER (WHERE coalesce({_num(c)} = -9999, false)) AS markers, "
    f"count(*) AS \"rows\" FROM weather_raw GROUP BY 1"
    for c in RAW_MEASURES
)


def _inferred(c: str) -> str:
    present = f"NOT {_missing(c)}"
    whole = f"(regexp_full_match(trim(\"{c}\"), '[+-]?[0-9]+') AND TRY_CAST(trim(\"{c}\") AS BIGINT) IS NOT NULL)"
    dec = f"regexp_full_match(trim(\"{c}\"), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"
    day = (f"(regexp_full_match(trim(\"{c}\"), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
           f"AND TRY_CAST(trim(\"{c}\") AS DATE) IS NOT NULL)")
    return (
        f"SELECT '{c}' AS column_name, CASE "
        f"WHEN count(*) FILTER (WHERE {present}) = 0 THEN 'string' "
        f"WHEN count(*) FILTER (WHERE {present} AND NOT {whole}) = 0 THEN 'bigint' "
        f"WHEN count(*) FILTER (WHERE {present} AND NOT {dec}) = 0 THEN 'double' "
        f"WHEN count(*) FILTER (WHERE {present} AND NOT {day}) = 0 THEN 'date' "
        f"ELSE 'string' END AS inferred FROM weather_raw"
    )


INFER_RAW_TYPES = "\nUNION ALL\n".join(_inferred(c) for c in RAW_COLUMNS)

DUPLICATE_STATION_HOURS = PREPARED + f"""
SELECT station_code, "date", "hour", count(*) AS "rows",
       count(DISTINCT struct_pack({", ".join(f'"{m}" := "{m}"' for m in MEASURES)})) AS distinct_readings
FROM prepared
WHERE station_code IS NOT NULL AND "date" IS NOT NULL AND "hour" IS NOT NULL
GROUP BY station_code, "date", "hour"
HAVING count(DISTINCT struct_pack({", ".join(f'"{m}" := "{m}"' for m in MEASURES)})) > 1
"""

STATION_YEAR_COVERAGE = PREPARED + """
, c AS (
  SELECT station_code, "year", count(DISTINCT "date" || ' ' || substr("hour", 1, 2)) AS observed_hours
  FROM prepared
  WHERE station_code IS NOT NULL AND "date" IS NOT NULL
    AND regexp_full_match("hour", '[0-9]{2}:[0-9]{2}')
  GROUP BY station_code, "year"
)
SELECT station_code, "year", observed_hours,
       CAST((make_date(CAST("year" AS INTEGER) + 1, 1, 1) - make_date(CAST("year" AS INTEGER), 1, 1)) * 24 AS BIGINT)
         AS hours_in_year,
       observed_hours / ((make_date(CAST("year" AS INTEGER) + 1, 1, 1) - make_date(CAST("year" AS INTEGER), 1, 1)) * 24)
         AS coverage
FROM c
"""

_ATTRS = ("station", "state", "region", "latitude", "longitude", "height")

STATION_ATTRIBUTE_CONFLICTS = PREPARED + f"""
, c AS (
  SELECT station_code, count(*) AS "rows",
         {", ".join(f'count(DISTINCT "{a}") AS {a}_values' for a in _ATTRS)}
  FROM prepared WHERE station_code IS NOT NULL GROUP BY station_code
)
SELECT * FROM c WHERE {" OR ".join(f"{a}_values > 1" for a in _ATTRS)}
"""
