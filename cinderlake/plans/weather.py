"""Weather reports and fire-weather joins.

Fires join weather on the incident time rounded to the hour: an inner equi-join,
so a missing hour drops the fire and a repeated hour counts it once per reading.
Reports that only need counts per hour aggregate the fires per hour first, so the
join sees one row per hour on each side whatever the number of fires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.datetime import month_name, parse_iso_minute
from cinderlake.functions.bands import precipitation_band, temperature_band, windspeed_band
from cinderlake.operators import cleaning
from cinderlake.operators.aggregate import count_by
from cinderlake.plans.catalog import FireData

FIRST_YEAR, LAST_YEAR = 2011, 2022


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather table: well-formed, complete hourly readings."""
    return FireData(spark, data_dir).weather


def fires_per_hour(fires: DataFrame) -> DataFrame:
    """Fires per rounded hour with their summed response time: ``hour, fires, response_sum``."""
    return (fires.filter(F.col("incident_rounded_datetime").isNotNull())
            .groupBy(F.col("incident_rounded_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("fires"), F.sum("response_time_seconds").alias("response_sum")))


def _band_report(spark, data_dir, measure, band, label, freq):
    data = FireData(spark, data_dir)
    weather = data.weather.select("capture_time", band(F.col(measure)).alias(label))
    per_hour = fires_per_hour(data.fires)
    pairs = (weather.join(per_hour, weather.capture_time == per_hour.hour, "inner")
             .groupBy(label).agg(F.sum("fires").alias("incident_count")))
    hours = count_by(weather, [label], freq)
    return pairs.join(hours, label, "left").orderBy(label)


def incidents_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per temperature band beside the weather hours in each band."""
    return _band_report(spark, data_dir, "temperature", temperature_band, "temperature_range",
                        "temperature_frequency")


def incidents_by_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per precipitation band beside the weather hours in each band."""
    return _band_report(spark, data_dir, "precipitation", precipitation_band, "precipitation_range",
                        "precipitation_frequency")


def incidents_by_windspeed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per wind-speed band beside the weather hours in each band."""
    return _band_report(spark, data_dir, "windspeed", windspeed_band, "windspeed_range",
                        "windspeed_frequency")


def response_time_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire count and mean response time per temperature band of the fire's hour."""
    data = FireData(spark, data_dir)
    weather = data.weather.select("capture_time", temperature_band(F.col("temperature")).alias("temperature_range"))
    per_hour = fires_per_hour(data.fires)
    joined = weather.join(per_hour, weather.capture_time == per_hour.hour, "inner")
    return joined.groupBy("temperature_range").agg(
        F.sum("fires").alias("fire_count"),
        (F.sum("response_sum") / F.sum("fires")).alias("avg_response_seconds"))


def join_fires_weather(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Each fire paired with every reading of its rounded hour."""
    return fires.join(weather, fires.incident_rounded_datetime == weather.capture_time, "inner")


def incidents_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fire enriched with the weather reading(s) of its rounded hour."""
    data = FireData(spark, data_dir)
    weather = data.weather.select("capture_time", "temperature", "precipitation", "rain", "windspeed",
                                  "cloudcover_percent")
    return join_fires_weather(data.fires, weather).select(
        "borough", "zipcode", "incident_class_group", "incident_class", "incident_datetime",
        "incident_rounded_datetime", "response_time_seconds", "temperature", "precipitation", "rain",
        "windspeed", "cloudcover_percent")


def temperature_range_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest temperature per calendar year."""
    weather = FireData(spark, data_dir).weather
    return weather.groupBy(F.year("capture_time").alias("year")).agg(
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))


def temperature_range_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest temperature per English month name, pooling all years."""
    weather = FireData(spark, data_dir).weather
    return weather.groupBy(month_name(F.col("capture_time")).alias("month")).agg(
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))


def weather_nan_hours_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, well-formed readings that hold a missing (NaN or NULL) measure."""
    raw = FireData(spark, data_dir).raw.weather_hourly
    bad = raw.filter(cleaning.weather_time_ok() & ~cleaning.weather_complete())
    return count_by(bad.withColumn("day", F.to_date(parse_iso_minute(F.col("capture_time")))), ["day"], "nan_rows")


def weather_hour_coverage(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                          last: int = LAST_YEAR) -> DataFrame:
    """Per year: clock hours, hours with readings, hours missing and hours repeated."""
    per_hour = count_by(FireData(spark, data_dir).weather, ["capture_time"], "_n")
    per_year = per_hour.groupBy(F.year("capture_time").alias("year")).agg(
        F.count(F.lit(1)).alias("present_hours"),
        F.count(F.when(F.col("_n") > 1, F.lit(1))).alias("repeated_hours"))
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    days = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date("year", F.lit(1), F.lit(1)))
    out = years.join(per_year, "year", "left")
    present = F.coalesce(F.col("present_hours"), F.lit(0)).cast("long")
    return out.select(
        "year", (days * 24).cast("int").alias("expected_hours"), present.alias("present_hours"),
        ((days * 24).cast("long") - present).alias("missing_hours"),
        F.coalesce(F.col("repeated_hours"), F.lit(0)).cast("long").alias("repeated_hours"))


# DuckDB statements of the same reports over the cleaned tables (see catalog.standalone_sql).
_TEMPERATURE_BAND_SQL = """CASE WHEN temperature < 0 THEN '<0' WHEN temperature >= 0 AND temperature <= 15 THEN '0-15'
  WHEN temperature > 15 AND temperature <= 30 THEN '15-30' ELSE '30+' END"""
_PRECIPITATION_BAND_SQL = """CASE WHEN precipitation = 0 THEN 'No rain'
  WHEN precipitation >= 0.1 AND precipitation <= 0.9 THEN 'Light Showers'
  WHEN precipitation >= 1 AND precipitation <= 10 THEN 'Moderate Showers' ELSE 'Heavy Showers' END"""
_WINDSPEED_BAND_SQL = """CASE WHEN windspeed >= 0 AND windspeed <= 10 THEN '<10'
  WHEN windspeed > 10 AND windspeed <= 20 THEN '10-20' WHEN windspeed > 20 AND windspeed <= 30 THEN '20-30'
  WHEN windspeed > 30 AND windspeed <= 40 THEN '30-40' ELSE '40+' END"""


def _band_sql(band: str, label: str, freq: str) -> str:
    return f"""
WITH banded AS (SELECT capture_time, {band} AS {label} FROM weather)
SELECT p.{label}, p.incident_count, h.{freq} FROM
  (SELECT b.{label}, count(*) AS incident_count FROM fire_incident f
   JOIN banded b ON f.incident_rounded_datetime = b.capture_time GROUP BY b.{label}) p
LEFT JOIN (SELECT {label}, count(*) AS {freq} FROM banded GROUP BY {label}) h ON p.{label} = h.{label}
ORDER BY p.{label}"""


CLEAN_WEATHER_SQL = "SELECT * FROM weather"
INCIDENTS_BY_TEMPERATURE_SQL = _band_sql(_TEMPERATURE_BAND_SQL, "temperature_range", "temperature_frequency")
INCIDENTS_BY_PRECIPITATION_SQL = _band_sql(_PRECIPITATION_BAND_SQL, "precipitation_range", "precipitation_frequency")
INCIDENTS_BY_WINDSPEED_SQL = _band_sql(_WINDSPEED_BAND_SQL, "windspeed_range", "windspeed_frequency")
RESPONSE_TIME_BY_TEMPERATURE_BAND_SQL = f"""
SELECT {_TEMPERATURE_BAND_SQL} AS temperature_range, count(*) AS fire_count,
       avg(f.response_time_seconds) AS avg_response_seconds
FROM fire_incident f JOIN weather w ON f.incident_rounded_datetime = w.capture_time GROUP BY 1"""
INCIDENTS_WITH_WEATHER_SQL = """
SELECT f.borough, f.zipcode, f.incident_class_group, f.incident_class, f.incident_datetime,
       f.incident_rounded_datetime, f.response_time_seconds, w.temperature, w.precipitation, w.rain,
       w.windspeed, w.cloudcover_percent
FROM fire_incident f JOIN weather w ON f.incident_rounded_datetime = w.capture_time"""
TEMPERATURE_RANGE_BY_YEAR_SQL = """
SELECT CAST(year(capture_time) AS INTEGER) AS year, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature FROM weather GROUP BY 1"""
TEMPERATURE_RANGE_BY_MONTH_SQL = """
SELECT strftime(capture_time, '%B') AS month, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature FROM weather GROUP BY 1"""
WEATHER_NAN_HOURS_BY_DAY_SQL = """
SELECT CAST(try_strptime(capture_time, '%Y-%m-%dT%H:%M') AS DATE) AS day, count(*) AS nan_rows
FROM weather_hourly
WHERE strftime(try_strptime(capture_time, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = capture_time
  AND (coalesce(lower(CAST(temperature AS VARCHAR)) = 'nan', true) OR coalesce(lower(CAST(precipitation AS VARCHAR)) = 'nan', true) OR coalesce(lower(CAST(rain AS VARCHAR)) = 'nan', true)
    OR coalesce(lower(CAST(cloudcover_percent AS VARCHAR)) = 'nan', true) OR coalesce(lower(CAST(cloudcover_low_percent AS VARCHAR)) = 'nan', true)
    OR coalesce(lower(CAST(cloudcover_mid_percent AS VARCHAR)) = 'nan', true) OR coalesce(lower(CAST(cloudcover_high_percent AS VARCHAR)) = 'nan', true)
    OR coalesce(lower(CAST(windspeed AS VARCHAR)) = 'nan', true) OR coalesce(lower(CAST(winddirection AS VARCHAR)) = 'nan', true))
GROUP BY 1"""
WEATHER_HOUR_COVERAGE_SQL = """
WITH per_hour AS (SELECT capture_time, count(*) AS n FROM weather GROUP BY capture_time),
     per_year AS (SELECT year(capture_time) AS year, count(*) AS present, count(*) FILTER (WHERE n > 1) AS repeated
                  FROM per_hour GROUP BY 1)
SELECT CAST(y.year AS INTEGER) AS year,
       CAST(datediff('hour', make_timestamp(y.year, 1, 1, 0, 0, 0), make_timestamp(y.year + 1, 1, 1, 0, 0, 0))
            AS INTEGER) AS expected_hours,
       coalesce(p.present, 0) AS present_hours,
       datediff('hour', make_timestamp(y.year, 1, 1, 0, 0, 0), make_timestamp(y.year + 1, 1, 1, 0, 0, 0))
         - coalesce(p.present, 0) AS missing_hours,
       coalesce(p.repeated, 0) AS repeated_hours
FROM range(2011, 2023) y(year) LEFT JOIN per_year p ON p.year = y.year"""
