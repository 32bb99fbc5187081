"""Field lists and schemas of the observation data model.

An observation has 27 text fields.  The first 26 are the columns of the
station export in export order; ``year`` is derived from ``date``.  Measures
stay text on the wire and are converted to doubles where they are used.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 26 export fields in file order, then the derived year.
EXPORT_FIELDS = (
    "date", "hour", "prcp", "stp", "smax", "smin", "gbrd", "temp", "dewp",
    "tmax", "tmin", "dmax", "dmin", "hmax", "hmin", "hmdy", "wdct", "gust",
    "wdsp", "region", "state", "station", "station_code", "latitude",
    "longitude", "height",
)
OBS_FIELDS = EXPORT_FIELDS + ("year",)

# The 17 measures, in field order.
MEASURES = (
    "prcp", "stp", "smax", "smin", "gbrd", "temp", "dewp", "tmax", "tmin",
    "dmax", "dmin", "hmax", "hmin", "hmdy", "wdct", "gust", "wdsp",
)

# The six measures that the validity filter tests and the summary aggregates.
SUMMARY_MEASURES = ("stp", "smax", "smin", "hmdy", "tmax", "tmin")

# Column names of the raw station export after its row-number column.
RAW_COLUMNS = (
    "obs_day", "obs_time_utc", "precip_mm", "press_station_mb", "press_max_mb",
    "press_min_mb", "radiation_kj_m2", "air_temp_c", "dew_point_c", "temp_max_c",
    "temp_min_c", "dew_max_c", "dew_min_c", "humid_max_pct", "humid_min_pct",
    "humid_pct", "wind_dir_deg", "wind_gust_ms", "wind_speed_ms", "region_code",
    "state_code", "station_name", "station_id", "lat_deg", "lon_deg", "elevation_m",
)
RAW_INDEX = "index"
RAW_MEASURES = RAW_COLUMNS[2:19]

# Topic names used by the jobs.
OBS_TOPIC = "weather_obs"
DEMO_TOPIC = "weather_demo"
DASHBOARD_TOPIC = "dashboard_summary"

# Missing-value marker of the station export.
MISSING_MARKER = -9999.0

# Default floors of the validity filter: the console summary and the
# dashboard summary.
STRICT_FLOOR = -1.0
LENIENT_FLOOR = -1000.0

# Year mod 1000 maps 2000-2021 to topic partitions 0-21.
PARTITION_MODULUS = 1000


def text_struct(names=OBS_FIELDS) -> StructType:
    """A struct of nullable text fields, in the given order."""
    return StructType([StructField(n, StringType(), True) for n in names])


OBS_SCHEMA = text_struct(OBS_FIELDS)

# Columns of a message as a topic source delivers it.
ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

# Output names of the state/year summary, in report order after the keys.
SUMMARY_COLUMNS = (
    "Avg_atm_p", "Max_air_p", "Min_air_p", "Avg_Humidity", "Max_temp",
    "Min_temp", "No_Station",
)
