"""Fire-prevention inspection reports over the cleaned inspection table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.places import BOROUGHS
from cinderlake.functions.text import five_digits
from cinderlake.operators.aggregate import count_by, count_if, status_summary
from cinderlake.plans.catalog import FireData

INVALID_BUCKET = "Invalid/Other"


def _inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return FireData(spark, data_dir).inspections


def clean_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspection table: date, status, ZIP, borough and year."""
    return _inspections(spark, data_dir)


def avg_inspections_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections per year as a double: the average of the single yearly count."""
    return (count_by(_inspections(spark, data_dir), ["year"], "_n")
            .select("year", F.col("_n").cast("double").alias("avg_inspections_per_year")))


def total_inspections_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections per year."""
    return count_by(_inspections(spark, data_dir), ["year"], "total_inspections_per_year")


def inspection_status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: mean count per status, total, approved and not-approved totals."""
    return status_summary(_inspections(spark, data_dir), ["year"])


def inspection_status_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and year: mean count per status, total, approved and not-approved totals."""
    return status_summary(_inspections(spark, data_dir), ["borough", "year"])


def inspection_status_by_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP and year: mean count per status, total, approved and not-approved totals."""
    return status_summary(_inspections(spark, data_dir), ["zipcode", "year"])


def inspections_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections per status text."""
    return count_by(_inspections(spark, data_dir), ["status"], "inspection_count")


def inspections_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections per borough."""
    return count_by(_inspections(spark, data_dir), ["borough"], "inspection_count")


def inspections_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections per ZIP."""
    return count_by(_inspections(spark, data_dir), ["zipcode"], "inspection_count")


def inspections_by_zip_in_borough(spark: SparkSession, data_dir: str, borough: str = "MANHATTAN") -> DataFrame:
    """Inspections per ZIP within one borough."""
    chosen = _inspections(spark, data_dir).filter(F.col("borough") == F.lit(borough))
    return count_by(chosen, ["zipcode"], "inspection_count")


def inspection_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: inspections and first and last date, busiest borough first."""
    return (_inspections(spark, data_dir).groupBy("borough").agg(
        F.count(F.lit(1)).alias("num_inspections"),
        F.min("insp_date").alias("first_inspection"),
        F.max("insp_date").alias("last_inspection"))
        .orderBy(F.desc("num_inspections")))


def inspection_approval_rate_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP: inspections, approved, not approved and the approval rate."""
    rows = _inspections(spark, data_dir).filter(F.col("zipcode").isNotNull())
    counts = rows.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("status") == F.lit("APPROVAL")).alias("approved"),
        count_if(F.col("status").startswith("NOT")).alias("not_approved"))
    decided = F.col("approved") + F.col("not_approved")
    return counts.withColumn("approval_rate", F.when(decided > 0, F.col("approved") / decided))


def profile_inspections_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections per valid five-digit ZIP, with one bucket for the rest."""
    rows = _inspections(spark, data_dir)
    group = F.when(five_digits(F.col("zipcode")), F.col("zipcode")).otherwise(F.lit(INVALID_BUCKET))
    return count_by(rows.select(group.alias("zipcode")), ["zipcode"], "inspection_count")


def profile_inspections_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections per borough and year, unknown boroughs in one yearless bucket."""
    rows = _inspections(spark, data_dir)
    known = F.coalesce(F.col("borough").isin(*BOROUGHS), F.lit(False))
    keyed = rows.select(F.when(known, F.col("borough")).otherwise(F.lit(INVALID_BUCKET)).alias("borough"),
                        F.when(known, F.col("year")).alias("year"))
    return count_by(keyed, ["borough", "year"], "inspection_count")


def profile_inspections_by_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections per valid ZIP and year, the rest in one yearless bucket."""
    rows = _inspections(spark, data_dir)
    valid = five_digits(F.col("zipcode"))
    keyed = rows.select(F.when(valid, F.col("zipcode")).otherwise(F.lit(INVALID_BUCKET)).alias("zipcode"),
                        F.when(valid, F.col("year")).alias("year"))
    return count_by(keyed, ["zipcode", "year"], "inspection_count")


# DuckDB statements of the same reports over the cleaned tables (see catalog.standalone_sql).
CLEAN_INSPECTIONS_SQL = "SELECT * FROM inspection"
AVG_INSPECTIONS_BY_YEAR_SQL = """
SELECT year, CAST(count(*) AS DOUBLE) AS avg_inspections_per_year FROM inspection GROUP BY year"""
TOTAL_INSPECTIONS_BY_YEAR_SQL = "SELECT year, count(*) AS total_inspections_per_year FROM inspection GROUP BY year"
INSPECTIONS_BY_STATUS_SQL = "SELECT status, count(*) AS inspection_count FROM inspection GROUP BY status"
INSPECTIONS_BY_BOROUGH_SQL = "SELECT borough, count(*) AS inspection_count FROM inspection GROUP BY borough"
INSPECTIONS_BY_ZIP_SQL = "SELECT zipcode, count(*) AS inspection_count FROM inspection GROUP BY zipcode"
INSPECTIONS_BY_ZIP_IN_BOROUGH_SQL = """
SELECT zipcode, count(*) AS inspection_count FROM inspection WHERE borough = 'MANHATTAN' GROUP BY zipcode"""
INSPECTION_FREQUENCY_SQL = """
SELECT borough, count(*) AS num_inspections, min(insp_date) AS first_inspection, max(insp_date) AS last_inspection
FROM inspection GROUP BY borough ORDER BY num_inspections DESC"""
INSPECTION_APPROVAL_RATE_BY_ZIP_SQL = """
SELECT zipcode, count(*) AS total, count(*) FILTER (WHERE status = 'APPROVAL') AS approved,
       count(*) FILTER (WHERE status LIKE 'NOT%') AS not_approved,
       CASE WHEN count(*) FILTER (WHERE status = 'APPROVAL' OR status LIKE 'NOT%') > 0
            THEN count(*) FILTER (WHERE status = 'APPROVAL')
                 / count(*) FILTER (WHERE status = 'APPROVAL' OR status LIKE 'NOT%') END AS approval_rate
FROM inspection WHERE zipcode IS NOT NULL GROUP BY zipcode"""
PROFILE_INSPECTIONS_BY_ZIP_SQL = """
SELECT CASE WHEN regexp_full_match(zipcode, '[0-9]{5}') THEN zipcode ELSE 'Invalid/Other' END AS zipcode,
       count(*) AS inspection_count FROM inspection GROUP BY 1"""
PROFILE_INSPECTIONS_BY_BOROUGH_YEAR_SQL = """
SELECT CASE WHEN known THEN borough ELSE 'Invalid/Other' END AS borough, CASE WHEN known THEN year END AS year,
       count(*) AS inspection_count
FROM (SELECT *, coalesce(borough IN ('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'RICHMOND / STATEN ISLAND'), false)
                AS known FROM inspection) GROUP BY 1, 2"""
PROFILE_INSPECTIONS_BY_ZIP_YEAR_SQL = """
SELECT CASE WHEN ok THEN zipcode ELSE 'Invalid/Other' END AS zipcode, CASE WHEN ok THEN year END AS year,
       count(*) AS inspection_count
FROM (SELECT *, coalesce(regexp_full_match(zipcode, '[0-9]{5}'), false) AS ok FROM inspection) GROUP BY 1, 2"""
