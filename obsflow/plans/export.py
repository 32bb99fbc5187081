"""Batch jobs over the raw station export (``weather_raw``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from ..operators import breaks, climate, filling, profiles, quality, register
from ..operators.prepare import filter_by_date, prepare_export
from ..schema import OBS_FIELDS, OBS_SCHEMA, RAW_COLUMNS
from ..session import run_folder, written
from ..sinks.files import export_csv, read_year_folders, split_by_year
from ..sources.files import read_csv_text
from ..sources.tables import read_table

RAW = "weather_raw"

# The per-year files keep the parsed date as a date.
SPLIT_SCHEMA = StructType(
    [StructField("date", DateType(), True)] + [f for f in OBS_SCHEMA.fields if f.name != "date"]
)


def raw_export(spark: SparkSession, folder: str) -> DataFrame:
    """The raw station export."""
    return read_table(spark, folder, RAW)


def prepared_text(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared 27-field rows with every value as exported text."""
    return prepare_export(raw_export(spark, folder), typed_date=False)


def infer_raw_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type each raw column would be read as, from all its values."""
    return profiles.infer_types(raw_export(spark, folder), RAW_COLUMNS)


def rows_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows per year, in year order."""
    return profiles.rows_per_year(prepared_text(spark, folder))


def distinct_years(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct observation years."""
    return profiles.distinct_years(raw_export(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per prepared column."""
    return profiles.null_profile(prepared_text(spark, folder), OBS_FIELDS)


def distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct present values per prepared column."""
    return profiles.distinct_profile(prepared_text(spark, folder), OBS_FIELDS)


def marker_profile(spark: SparkSession, folder: str) -> DataFrame:
    """-9999 markers per measure column and year."""
    return profiles.marker_profile(raw_export(spark, folder))


def rows_on_day(spark: SparkSession, folder: str, day: str = "2003-05-07") -> DataFrame:
    """Prepared rows observed on one day."""
    return filter_by_date(prepared_text(spark, folder), day)


def export_prepared_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared export written as one headed CSV folder, read back."""
    out = run_folder(spark, "prepared-csv")
    export_csv(prepared_text(spark, folder), out)
    return read_csv_text(spark, out, OBS_SCHEMA, keep_empty=True)


def split_raw_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared export written as one headed CSV folder per year, read back."""
    out = run_folder(spark, "yearly-csv")
    split_by_year(prepare_export(raw_export(spark, folder)), out)
    return read_year_folders(spark, out, SPLIT_SCHEMA)


def duplicate_station_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Station reading times repeated with different readings."""
    return quality.duplicate_station_hours(prepared_text(spark, folder))


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the hours of each year that each station reported."""
    return quality.station_year_coverage(prepared_text(spark, folder))


def station_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose name, state, region or position differ between rows."""
    return quality.station_attribute_conflicts(prepared_text(spark, folder))


def monthly_temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Unusually warm or cold months of each station."""
    return climate.monthly_temperature_anomalies(raw_export(spark, folder))


def predict_hourly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Air temperature of every row from 2018 on, learned from the years before."""
    return climate.predict_temperature(raw_export(spark, folder), "2018-01-01")


def temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and extreme temperatures per state, month, year and in all, from stored monthly sketches."""
    return climate.temperature_quantiles(written(climate.monthly_temperatures(raw_export(spark, folder)), "monthly-temperatures"))


def rain_return_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rain that each station must expect once in 10, 50 and 100 years."""
    return climate.rain_return_levels(raw_export(spark, folder))


def attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which name, state, region and position each station had when."""
    return register.attribute_history(raw_export(spark, folder))


def station_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Stations kept, lost and gained between any two years, from stored sketches of each year's stations."""
    return register.station_turnover(written(register.yearly_stations(raw_export(spark, folder)), "yearly-stations"))


def last_known_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Every timed row with missing measures filled from the station's past."""
    return filling.last_known_readings(raw_export(spark, folder))


def sensor_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Months between which each station's pressure keeps its level."""
    return breaks.sensor_breaks(raw_export(spark, folder))
