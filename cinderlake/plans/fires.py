"""Fire-incident reports over the cleaned fire_incident table.

Every report takes ``(spark, data_dir)`` and returns a lazy DataFrame. Borough and
class values are compared exactly as written, NULL forming its own group, and
repeated incident rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.datetime import in_years
from cinderlake.functions.places import zip_to_borough
from cinderlake.operators.aggregate import count_by, exact_median, top_k_per_group
from cinderlake.operators.cleaning import clean_incidents
from cinderlake.plans.catalog import FireData

FIRST_YEAR, LAST_YEAR = 2011, 2020
DWELLING_CLASSES = (
    "Multiple Dwelling 'A' - Food on the stove fire",
    "Multiple Dwelling 'B' Fire",
    "Multiple Dwelling 'A' - Other fire",
    "Multiple Dwelling 'A' - Compactor fire",
    "Private Dwelling Fire",
)


def _fires(spark: SparkSession, data_dir: str) -> DataFrame:
    return FireData(spark, data_dir).fires


def _year():
    return F.year("incident_datetime")


def clean_fire_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fire_incident table: complete fire records, typed and normalized."""
    return _fires(spark, data_dir)


def incidents_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per borough."""
    return count_by(_fires(spark, data_dir), ["borough"], "incidents_per_borough")


def total_fires_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per borough, named as in the coverage reports."""
    return count_by(_fires(spark, data_dir), ["borough"], "total_fire_incidents")


def incidents_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per borough and year, sorted by borough then year, NULL last."""
    fires = _fires(spark, data_dir).withColumn("incident_year", _year())
    return (count_by(fires, ["borough", "incident_year"], "count_per_year")
            .orderBy(F.asc_nulls_last("borough"), F.asc_nulls_last("incident_year")))


def incidents_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per police precinct within each borough, borough descending."""
    return (count_by(_fires(spark, data_dir), ["borough", "police_precinct"], "incident_count")
            .orderBy(F.desc_nulls_last("borough")))


def incidents_by_group_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural and non-structural fires per year."""
    fires = _fires(spark, data_dir).withColumn("year", _year())
    return count_by(fires, ["incident_class_group", "year"], "incident_count")


def incidents_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per incident class within its class group."""
    return count_by(_fires(spark, data_dir), ["incident_class_group", "incident_class"], "incident_count")


def _avg_by_borough_year(spark, data_dir, value, name):
    fires = _fires(spark, data_dir).withColumn("year", _year())
    return (fires.groupBy("year", "borough").agg(F.avg(value).alias(name))
            .orderBy(F.asc_nulls_last("borough"), F.asc_nulls_last("year")))


def avg_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean travel time of fires per borough and year."""
    return _avg_by_borough_year(spark, data_dir, "travel_time_seconds", "avg_travel_seconds")


def avg_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response time of fires per borough and year."""
    return _avg_by_borough_year(spark, data_dir, "response_time_seconds", "avg_response_seconds")


def fires_in_period(fires: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Fires whose incident time falls in years ``first`` to ``last``."""
    return fires.filter(in_years(F.col("incident_datetime"), first, last))


def period_counts(fires: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Per borough: fires in the period with a ZIP, and dwelling fires in the period."""
    return fires_in_period(fires, first, last).groupBy("borough").agg(
        F.count("zipcode").alias("total_incident"),
        F.count(F.when(F.trim(F.col("incident_class")).isin(*DWELLING_CLASSES), F.lit(1)))
        .alias("housing_fire_incidents"))


def incidents_in_period(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                        last: int = LAST_YEAR) -> DataFrame:
    """Fires with a known ZIP per borough within years ``first`` to ``last``."""
    return period_counts(FireData(spark, data_dir).fires_in(first, last), first, last).select("borough", "total_incident")


def response_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """True minimum, maximum and mean response time over all fires."""
    return _fires(spark, data_dir).agg(
        F.min("response_time_seconds").alias("min_response_seconds"),
        F.max("response_time_seconds").alias("max_response_seconds"),
        F.avg("response_time_seconds").alias("avg_response_seconds"))


def incident_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each whole value of borough, incident class and class group.

    One pass: each fire is expanded into its three (column, value) pairs and the
    pairs are counted together.
    """
    fires = _fires(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in ("borough", "incident_class", "incident_class_group")])
    exploded = fires.select(F.inline(pairs))
    return count_by(exploded, ["column_name", "value"], "row_count")


def incidents_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per borough and hour of the day (0-23)."""
    fires = _fires(spark, data_dir).filter(F.col("incident_datetime").isNotNull())
    return count_by(fires.withColumn("hour_of_day", F.hour("incident_datetime")),
                    ["borough", "hour_of_day"], "fire_count")


def top_alarm_boxes_by_borough(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` alarm boxes with the most fires in each borough, ties to the smaller box."""
    counts = count_by(_fires(spark, data_dir), ["borough", "alarm_box_number"], "fire_count")
    top = top_k_per_group(counts, ["borough"], [F.desc("fire_count"), F.asc("alarm_box_number")], k)
    return top.select("borough", F.col("rank").cast("int").alias("rank"), "alarm_box_number", "fire_count")


def zip_borough_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires whose reported borough differs from the borough of their ZIP number."""
    fires = (_fires(spark, data_dir).filter(F.col("zipcode").isNotNull())
             .withColumn("zip_borough", zip_to_borough(F.col("zipcode"))))
    differs = fires.filter(~F.col("borough").eqNullSafe(F.col("zip_borough")))
    return count_by(differs, ["borough", "zip_borough"], "incident_count")


def median_response_time_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median response time per borough and year."""
    fires = (_fires(spark, data_dir).filter(F.col("incident_datetime").isNotNull())
             .withColumn("year", _year()))
    return exact_median(fires, ["borough", "year"], "response_time_seconds",
                        count_name="fires", median_name="median_response_seconds")


def incidents_by_alarm_source_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per alarm source and year."""
    fires = _fires(spark, data_dir).withColumn("year", _year())
    return count_by(fires, ["alarm_src", "year"], "incident_count")


def fires_by_alarm_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per borough and normalized alarm-box location."""
    return count_by(_fires(spark, data_dir), ["borough", "alarm_location"], "fire_count")


def approx_response_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of response time per borough and year.

    Uses Spark's mergeable quantile sketch, so a group is summarized in bounded
    memory however many fires it holds; rank error is at most n / ``accuracy``.
    """
    fires = (_fires(spark, data_dir).filter(F.col("incident_datetime").isNotNull())
             .withColumn("year", _year()))
    q = F.percentile_approx("response_time_seconds", [0.5, 0.9], accuracy)
    return (fires.groupBy("borough", "year")
            .agg(F.count(F.lit(1)).alias("fires"), q.alias("_q"))
            .select("borough", "year", "fires", F.col("_q")[0].cast("int").alias("p50_response_seconds"),
                    F.col("_q")[1].cast("int").alias("p90_response_seconds")))


def approx_distinct_alarm_boxes(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate number of distinct alarm boxes with fires per borough and year (HyperLogLog++)."""
    fires = _fires(spark, data_dir).withColumn("year", _year())
    return fires.groupBy("borough", "year").agg(
        F.count(F.lit(1)).alias("fires"),
        F.approx_count_distinct("alarm_box_number", rsd).alias("distinct_boxes"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per incident id: the version that closed last, NULL counting as earliest.

    Ties go to the version whose other columns, compared in order with NULL lowest, are greatest, so
    merging the same or an older version again changes nothing.
    """
    others = [name for name in versions.columns if name != "starfire_incident_id"]
    latest = F.max(F.struct("incident_close_time", F.struct(*others).alias("row"))).alias("latest")
    return versions.groupBy("starfire_incident_id").agg(latest).select("starfire_incident_id", "latest.row.*")


def latest_fire_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned fires without repeats: each incident once, in its latest version."""
    return latest_versions(clean_incidents(FireData(spark, data_dir).raw.fire_dispatch, keep_id=True))


def response_time_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and hour of day: fires, mean and exact median response time.

    Shows when in the day response is slowest; the median is robust to the calls
    that stay open for hours.
    """
    fires = (_fires(spark, data_dir).filter(F.col("incident_datetime").isNotNull())
             .withColumn("hour_of_day", F.hour("incident_datetime")))
    means = fires.groupBy("borough", "hour_of_day").agg(F.avg("response_time_seconds").alias("avg_response_seconds"))
    medians = exact_median(fires, ["borough", "hour_of_day"], "response_time_seconds",
                           count_name="fires", median_name="median_response_seconds")
    return medians.join(means, ["borough", "hour_of_day"]).select(
        "borough", "hour_of_day", "fires", "avg_response_seconds", "median_response_seconds")


# DuckDB statements of the same reports over the cleaned tables (see catalog.standalone_sql).
CLEAN_FIRE_INCIDENTS_SQL = "SELECT * FROM fire_incident"
INCIDENTS_BY_BOROUGH_SQL = "SELECT borough, count(*) AS incidents_per_borough FROM fire_incident GROUP BY borough"
TOTAL_FIRES_BY_BOROUGH_SQL = "SELECT borough, count(*) AS total_fire_incidents FROM fire_incident GROUP BY borough"
INCIDENTS_BY_BOROUGH_YEAR_SQL = """
SELECT borough, CAST(year(incident_datetime) AS INTEGER) AS incident_year, count(*) AS count_per_year
FROM fire_incident GROUP BY ALL ORDER BY borough ASC NULLS LAST, incident_year ASC NULLS LAST"""
INCIDENTS_BY_PRECINCT_SQL = """
SELECT borough, police_precinct, count(*) AS incident_count FROM fire_incident GROUP BY ALL
ORDER BY borough DESC NULLS LAST"""
INCIDENTS_BY_GROUP_YEAR_SQL = """
SELECT incident_class_group, CAST(year(incident_datetime) AS INTEGER) AS year, count(*) AS incident_count
FROM fire_incident GROUP BY ALL"""
INCIDENTS_BY_CLASS_SQL = """
SELECT incident_class_group, incident_class, count(*) AS incident_count FROM fire_incident GROUP BY ALL"""
AVG_TRAVEL_TIME_SQL = """
SELECT CAST(year(incident_datetime) AS INTEGER) AS year, borough, avg(travel_time_seconds) AS avg_travel_seconds
FROM fire_incident GROUP BY ALL ORDER BY borough ASC NULLS LAST, year ASC NULLS LAST"""
AVG_RESPONSE_TIME_SQL = """
SELECT CAST(year(incident_datetime) AS INTEGER) AS year, borough, avg(response_time_seconds) AS avg_response_seconds
FROM fire_incident GROUP BY ALL ORDER BY borough ASC NULLS LAST, year ASC NULLS LAST"""
INCIDENTS_IN_PERIOD_SQL = """
SELECT borough, count(zipcode) AS total_incident FROM fire_incident
WHERE year(incident_datetime) BETWEEN 2011 AND 2020 GROUP BY borough"""
RESPONSE_TIME_SUMMARY_SQL = """
SELECT min(response_time_seconds) AS min_response_seconds, max(response_time_seconds) AS max_response_seconds,
       avg(response_time_seconds) AS avg_response_seconds FROM fire_incident"""
INCIDENT_VALUE_FREQUENCIES_SQL = """
SELECT 'borough' AS column_name, borough AS value, count(*) AS row_count FROM fire_incident GROUP BY borough
UNION ALL
SELECT 'incident_class', incident_class, count(*) FROM fire_incident GROUP BY incident_class
UNION ALL
SELECT 'incident_class_group', incident_class_group, count(*) FROM fire_incident GROUP BY incident_class_group"""
INCIDENTS_BY_HOUR_OF_DAY_SQL = """
SELECT borough, CAST(hour(incident_datetime) AS INTEGER) AS hour_of_day, count(*) AS fire_count
FROM fire_incident WHERE incident_datetime IS NOT NULL GROUP BY ALL"""
TOP_ALARM_BOXES_BY_BOROUGH_SQL = """
SELECT borough, CAST(rank AS INTEGER) AS rank, alarm_box_number, fire_count FROM (
  SELECT borough, alarm_box_number, count(*) AS fire_count,
         row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, alarm_box_number ASC) AS rank
  FROM fire_incident GROUP BY borough, alarm_box_number)
WHERE rank <= 10"""
ZIP_BOROUGH_MISMATCH_SQL = """
SELECT borough, zip_borough, count(*) AS incident_count FROM (
  SELECT borough, CASE WHEN CAST(zipcode AS HUGEINT) BETWEEN 10001 AND 10282 THEN 'MANHATTAN'
                       WHEN CAST(zipcode AS HUGEINT) BETWEEN 10301 AND 10314 THEN 'RICHMOND / STATEN ISLAND'
                       WHEN CAST(zipcode AS HUGEINT) BETWEEN 10451 AND 10475 THEN 'BRONX'
                       WHEN CAST(zipcode AS HUGEINT) BETWEEN 11201 AND 11256 THEN 'BROOKLYN'
                       ELSE 'QUEENS' END AS zip_borough
  FROM fire_incident WHERE zipcode IS NOT NULL)
WHERE borough IS DISTINCT FROM zip_borough GROUP BY ALL"""
MEDIAN_RESPONSE_TIME_BY_BOROUGH_YEAR_SQL = """
SELECT borough, CAST(year(incident_datetime) AS INTEGER) AS year, count(*) AS fires,
       CAST(median(response_time_seconds) AS DOUBLE) AS median_response_seconds
FROM fire_incident WHERE incident_datetime IS NOT NULL GROUP BY ALL"""
INCIDENTS_BY_ALARM_SOURCE_YEAR_SQL = """
SELECT alarm_src, CAST(year(incident_datetime) AS INTEGER) AS year, count(*) AS incident_count
FROM fire_incident GROUP BY ALL"""
FIRES_BY_ALARM_LOCATION_SQL = """
SELECT borough, alarm_location, count(*) AS fire_count FROM fire_incident GROUP BY ALL"""
RESPONSE_TIME_BY_HOUR_OF_DAY_SQL = """
SELECT borough, CAST(hour(incident_datetime) AS INTEGER) AS hour_of_day, count(*) AS fires,
       avg(response_time_seconds) AS avg_response_seconds,
       CAST(median(response_time_seconds) AS DOUBLE) AS median_response_seconds
FROM fire_incident WHERE incident_datetime IS NOT NULL GROUP BY ALL"""
