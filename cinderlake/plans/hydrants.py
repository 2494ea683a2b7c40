"""Hydrant reports and hydrant-inspection-fire coverage reports.

Every side is aggregated to one row per ZIP or borough before it is joined, so the
joins combine small summaries and never multiply raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.text import control_trim
from cinderlake.operators.aggregate import count_by
from cinderlake.operators.cleaning import finalize_geocoded_hydrants, geocoded_fields
from cinderlake.plans.catalog import FireData
from cinderlake.sources.sinks import append_managed


def clean_hydrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hydrants with a location and a known borough digit: ``borough, lon, lat``."""
    return FireData(spark, data_dir).clean_hydrants


def assign_hydrant_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hydrants table: each placed hydrant with canonical borough and its ZIP."""
    return FireData(spark, data_dir).hydrants


def profile_raw_hydrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hydrant rows per trimmed borough field, before any validation."""
    raw = FireData(spark, data_dir).raw.hydrant_raw
    return count_by(raw.select(control_trim(F.col("boro")).alias("boro")), ["boro"], "row_count")


def hydrants_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hydrants per borough."""
    return count_by(FireData(spark, data_dir).hydrants, ["borough"], "total_hydrants")


def hydrants_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hydrants per ZIP."""
    return count_by(FireData(spark, data_dir).hydrants, ["zipcode"], "hydrant_count")


def hydrants_by_borough_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hydrants per borough and ZIP."""
    return count_by(FireData(spark, data_dir).hydrants, ["borough", "zipcode"], "total_hydrants")


def hydrants_by_zip_in_borough(spark: SparkSession, data_dir: str, borough: str = "MANHATTAN") -> DataFrame:
    """Hydrants per ZIP within one borough."""
    chosen = FireData(spark, data_dir).hydrants.filter(F.col("borough") == F.lit(borough))
    return count_by(chosen, ["zipcode"], "total_hydrants")


def hydrants_with_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hydrants per ZIP and borough beside the ZIP's inspections (NULL when none)."""
    data = FireData(spark, data_dir)
    hydrants = count_by(data.hydrants, ["zipcode", "borough"], "total_hydrants")
    inspections = count_by(data.inspections.filter(F.col("zipcode").isNotNull()), ["zipcode"], "inspection_count")
    return hydrants.join(inspections, "zipcode", "left").select(
        "zipcode", "borough", "total_hydrants", "inspection_count")


def _zip_coverage(data: FireData, borough: str) -> DataFrame:
    inspections = count_by(
        data.inspections.filter((F.col("borough") == F.lit(borough)) & F.col("zipcode").isNotNull()),
        ["zipcode"], "total_inspections")
    hydrants = count_by(
        data.hydrants.filter((F.col("borough") == F.lit(borough)) & F.col("zipcode").isNotNull()),
        ["zipcode"], "total_hydrants")
    return inspections.join(hydrants, "zipcode", "inner")


def coverage_by_zip(spark: SparkSession, data_dir: str, borough: str = "MANHATTAN") -> DataFrame:
    """ZIPs of one borough with both inspections and hydrants, and both counts."""
    return _zip_coverage(FireData(spark, data_dir), borough).select(
        "zipcode", "total_inspections", "total_hydrants")


def coverage_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections and hydrants per borough for any borough on either side.

    After the full join the rows are regrouped by the merged borough, so the NULL
    borough groups of the two sides end up in one row.
    """
    data = FireData(spark, data_dir)
    i = count_by(data.inspections, ["borough"], "total_inspections").alias("i")
    h = count_by(data.hydrants, ["borough"], "total_hydrants").alias("h")
    joined = i.join(h, F.col("i.borough") == F.col("h.borough"), "full")
    return joined.groupBy(F.coalesce(F.col("i.borough"), F.col("h.borough")).alias("borough")).agg(
        F.sum(F.coalesce(F.col("total_inspections"), F.lit(0))).cast("long").alias("total_inspections"),
        F.sum(F.coalesce(F.col("total_hydrants"), F.lit(0))).cast("long").alias("total_hydrants"))


def coverage_and_fires_by_zip(spark: SparkSession, data_dir: str, borough: str = "MANHATTAN") -> DataFrame:
    """Coverage of one borough's ZIPs beside fire counts of every (borough, ZIP) fire group."""
    data = FireData(spark, data_dir)
    coverage = _zip_coverage(data, borough)
    fires = count_by(data.fires.filter(F.col("zipcode").isNotNull()), ["borough", "zipcode"],
                     "total_fire_incidents").drop("borough")
    return coverage.join(fires, "zipcode", "left").select(
        F.col("zipcode").alias("location"), "total_inspections", "total_hydrants",
        F.coalesce(F.col("total_fire_incidents"), F.lit(0)).alias("total_fire_incidents"))


def coverage_and_fires_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boroughs with both inspections and hydrants, with those counts and their fires."""
    data = FireData(spark, data_dir)
    i = count_by(data.inspections.filter(F.col("borough").isNotNull()), ["borough"], "total_inspections")
    h = count_by(data.hydrants.filter(F.col("borough").isNotNull()), ["borough"], "total_hydrants")
    fires = count_by(data.fires, ["borough"], "total_fire_incidents")
    return i.join(h, "borough", "inner").join(fires, "borough", "left").select(
        "borough", "total_inspections", "total_hydrants",
        F.coalesce(F.col("total_fire_incidents"), F.lit(0)).alias("total_fire_incidents"))


def fires_and_hydrants_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires and hydrants per borough for any borough on either side, not regrouped."""
    data = FireData(spark, data_dir)
    f = count_by(data.fires, ["borough"], "total_fire_incidents").alias("f")
    h = count_by(data.hydrants, ["borough"], "total_hydrants").alias("h")
    joined = f.join(h, F.col("f.borough") == F.col("h.borough"), "full")
    return joined.select(
        F.coalesce(F.col("f.borough"), F.col("h.borough")).alias("borough"),
        F.coalesce(F.col("total_fire_incidents"), F.lit(0)).alias("total_fire_incidents"),
        F.coalesce(F.col("total_hydrants"), F.lit(0)).alias("total_hydrants"))


def load_geocoded(lines: DataFrame, table: str, load_id: str) -> tuple[DataFrame, DataFrame]:
    """Load geocoded hydrant lines (column value) into the managed table ``table``.

    Returns this load's rows, with an empty borough where the name is unknown, and the lines that can't
    be read. The same load id again replaces the load.
    """
    rows = finalize_geocoded_hydrants(lines).select(F.coalesce("borough", F.lit("")).alias("borough"), "zipcode")
    append_managed(rows, table, load_id)
    ok, *_ = geocoded_fields(F.col("value"))
    return lines.sparkSession.table(table).where(F.col("load_id") == load_id).drop("load_id"), lines.filter(~ok)



# DuckDB statements of the same reports over the cleaned tables (see catalog.standalone_sql).
CLEAN_HYDRANTS_QUERY_SQL = "SELECT * FROM clean_hydrants"
ASSIGN_HYDRANT_ZIP_SQL = "SELECT * FROM hydrants"
PROFILE_RAW_HYDRANTS_SQL = r"""
SELECT regexp_replace(boro, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS boro, count(*) AS row_count
FROM hydrant_raw GROUP BY 1"""
HYDRANTS_BY_BOROUGH_SQL = "SELECT borough, count(*) AS total_hydrants FROM hydrants GROUP BY borough"
HYDRANTS_BY_ZIP_SQL = "SELECT zipcode, count(*) AS hydrant_count FROM hydrants GROUP BY zipcode"
HYDRANTS_BY_BOROUGH_ZIP_SQL = "SELECT borough, zipcode, count(*) AS total_hydrants FROM hydrants GROUP BY ALL"
HYDRANTS_BY_ZIP_IN_BOROUGH_SQL = """
SELECT zipcode, count(*) AS total_hydrants FROM hydrants WHERE borough = 'MANHATTAN' GROUP BY zipcode"""
