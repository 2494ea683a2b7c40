"""Per-place overviews that combine fires, hydrants, inspections and census data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.places import BOROUGHS, zip_to_borough
from cinderlake.operators.aggregate import count_by
from cinderlake.plans.catalog import FireData
from cinderlake.plans.census import fires_per_zip
from cinderlake.plans.fires import FIRST_YEAR, LAST_YEAR


def zip_fire_safety_profile(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                            last: int = LAST_YEAR) -> DataFrame:
    """One row per ZIP area: fires, hydrants, inspections, population, housing,
    mean income and fires per 1,000 residents."""
    data = FireData(spark, data_dir)
    zips = data.raw.zip_areas.select("zipcode").distinct()
    hydrants = count_by(data.hydrants, ["zipcode"], "hydrants")
    inspections = count_by(data.inspections.filter(F.col("zipcode").isNotNull()), ["zipcode"], "inspections")
    income = data.census.groupBy("zipcode").agg(F.avg("mean_income").alias("avg_mean_income"))
    people = data.decennial.select("zipcode", "population", "housing_units")
    joined = (zips.join(fires_per_zip(data.fires_in(first, last), first, last), "zipcode", "left")
              .join(hydrants, "zipcode", "left").join(inspections, "zipcode", "left")
              .join(people, "zipcode", "left").join(income, "zipcode", "left"))
    fires = F.coalesce(F.col("fires"), F.lit(0))
    pop = F.col("population")
    return joined.select(
        "zipcode", zip_to_borough(F.col("zipcode")).alias("borough"), fires.alias("fires"),
        F.coalesce(F.col("hydrants"), F.lit(0)).alias("hydrants"),
        F.coalesce(F.col("inspections"), F.lit(0)).alias("inspections"),
        "population", "housing_units", "avg_mean_income",
        F.when(pop.isNotNull() & (pop != 0), fires * 1000.0 / pop).alias("fires_per_1000_residents"))


def borough_year_overview(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                          last: int = LAST_YEAR) -> DataFrame:
    """Every borough and year of the period: fires, mean response time, inspections,
    population and fires per 100,000 residents."""
    data = FireData(spark, data_dir)
    n_years = last - first + 1
    grid = spark.range(len(BOROUGHS) * n_years).select(
        F.element_at(F.array(*[F.lit(b) for b in BOROUGHS]), (F.col("id") / n_years).cast("int") + 1)
        .alias("borough"),
        (F.lit(first) + F.col("id") % n_years).cast("int").alias("year"))
    fires = (data.fires_in(first, last)
             .groupBy("borough", F.year("incident_datetime").alias("year"))
             .agg(F.count(F.lit(1)).alias("fires"), F.avg("response_time_seconds").alias("avg_response_seconds")))
    inspections = count_by(data.inspections, ["borough", "year"], "inspections")
    population = data.census.groupBy("borough", "year").agg(F.sum("tot_pop").alias("population"))
    joined = (grid.join(fires, ["borough", "year"], "left").join(inspections, ["borough", "year"], "left")
              .join(population, ["borough", "year"], "left"))
    n_fires = F.coalesce(F.col("fires"), F.lit(0))
    pop = F.coalesce(F.col("population"), F.lit(0)).cast("long")
    return joined.select(
        "borough", "year", n_fires.alias("fires"), "avg_response_seconds",
        F.coalesce(F.col("inspections"), F.lit(0)).alias("inspections"), pop.alias("population"),
        F.when(pop != 0, n_fires * 100000.0 / pop).alias("fires_per_100k"))


def fires_per_hydrant_by_zip(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                             last: int = LAST_YEAR) -> DataFrame:
    """Per ZIP area: fires in the period, placed hydrants and fires per hydrant
    (NULL without hydrants), to rank hydrant coverage against fire load."""
    profile = zip_fire_safety_profile(spark, data_dir, first, last)
    return profile.select(
        "zipcode", "borough", "fires", "hydrants",
        F.when(F.col("hydrants") > 0, F.col("fires") / F.col("hydrants")).alias("fires_per_hydrant"))


def inspection_recency_by_zip(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                              last: int = LAST_YEAR) -> DataFrame:
    """Per ZIP area: its last inspection, how many days that lies before the latest
    inspection anywhere in the table, and its fires in the period.

    ZIPs that go longest without an inspection while carrying many fires stand out.
    ``days_since_inspection`` is NULL for a ZIP never inspected.
    """
    data = FireData(spark, data_dir)
    zips = data.raw.zip_areas.select("zipcode").distinct()
    latest = data.inspections.groupBy("zipcode").agg(F.max("insp_date").alias("last_inspection"),
                                              F.count(F.lit(1)).alias("inspections"))
    # The newest date over the per-ZIP summary, inspections without a ZIP included: one row
    # per inspected ZIP, so the single window partition stays as small as the list of ZIPs.
    latest = latest.withColumn("_newest", F.max("last_inspection").over(Window.partitionBy()))
    joined = (zips.join(latest, "zipcode", "left")
              .join(fires_per_zip(data.fires_in(first, last), first, last), "zipcode", "left"))
    return joined.select(
        "zipcode", "last_inspection", F.coalesce(F.col("inspections"), F.lit(0)).alias("inspections"),
        F.datediff(F.col("_newest"), F.col("last_inspection")).alias("days_since_inspection"),
        F.coalesce(F.col("fires"), F.lit(0)).alias("fires"))


# DuckDB statements of the same reports over the cleaned tables (see catalog.standalone_sql).
ZIP_FIRE_SAFETY_PROFILE_SQL = """
SELECT z.zipcode,
       CASE WHEN TRY_CAST(z.zipcode AS HUGEINT) IS NULL THEN NULL
            WHEN TRY_CAST(z.zipcode AS HUGEINT) BETWEEN 10001 AND 10282 THEN 'MANHATTAN'
            WHEN TRY_CAST(z.zipcode AS HUGEINT) BETWEEN 10301 AND 10314 THEN 'RICHMOND / STATEN ISLAND'
            WHEN TRY_CAST(z.zipcode AS HUGEINT) BETWEEN 10451 AND 10475 THEN 'BRONX'
            WHEN TRY_CAST(z.zipcode AS HUGEINT) BETWEEN 11201 AND 11256 THEN 'BROOKLYN'
            ELSE 'QUEENS' END AS borough,
       coalesce(f.n, 0) AS fires, coalesce(h.n, 0) AS hydrants, coalesce(i.n, 0) AS inspections,
       d.population, d.housing_units, c.avg_mean_income,
       CASE WHEN d.population <> 0 THEN coalesce(f.n, 0) * 1000.0 / d.population END AS fires_per_1000_residents
FROM (SELECT DISTINCT zipcode FROM zip_areas) z
LEFT JOIN (SELECT zipcode, count(*) AS n FROM fire_incident
           WHERE year(incident_datetime) BETWEEN 2011 AND 2020 GROUP BY zipcode) f ON z.zipcode = f.zipcode
LEFT JOIN (SELECT zipcode, count(*) AS n FROM hydrants GROUP BY zipcode) h ON z.zipcode = h.zipcode
LEFT JOIN (SELECT zipcode, count(*) AS n FROM inspection GROUP BY zipcode) i ON z.zipcode = i.zipcode
LEFT JOIN decennial d ON z.zipcode = d.zipcode
LEFT JOIN (SELECT zipcode, avg(mean_income) AS avg_mean_income FROM census GROUP BY zipcode) c
  ON z.zipcode = c.zipcode"""
BOROUGH_YEAR_OVERVIEW_SQL = """
SELECT g.borough, CAST(g.year AS INTEGER) AS year, coalesce(f.n, 0) AS fires, f.avg_response AS avg_response_seconds,
       coalesce(i.n, 0) AS inspections, CAST(coalesce(c.pop, 0) AS BIGINT) AS population,
       CASE WHEN coalesce(c.pop, 0) <> 0 THEN coalesce(f.n, 0) * 100000.0 / c.pop END AS fires_per_100k
FROM (SELECT b.borough, y.year FROM
        (VALUES ('MANHATTAN'), ('BRONX'), ('BROOKLYN'), ('QUEENS'), ('RICHMOND / STATEN ISLAND')) b(borough),
        range(2011, 2021) y(year)) g
LEFT JOIN (SELECT borough, year(incident_datetime) AS year, count(*) AS n, avg(response_time_seconds) AS avg_response
           FROM fire_incident WHERE incident_datetime IS NOT NULL GROUP BY ALL) f
  ON g.borough = f.borough AND g.year = f.year
LEFT JOIN (SELECT borough, year, count(*) AS n FROM inspection GROUP BY ALL) i
  ON g.borough = i.borough AND g.year = i.year
LEFT JOIN (SELECT borough, year, sum(tot_pop) AS pop FROM census GROUP BY ALL) c
  ON g.borough = c.borough AND g.year = c.year"""
FIRES_PER_HYDRANT_BY_ZIP_SQL = """
SELECT z.zipcode,
       CASE WHEN TRY_CAST(z.zipcode AS HUGEINT) IS NULL THEN NULL
            WHEN TRY_CAST(z.zipcode AS HUGEINT) BETWEEN 10001 AND 10282 THEN 'MANHATTAN'
            WHEN TRY_CAST(z.zipcode AS HUGEINT) BETWEEN 10301 AND 10314 THEN 'RICHMOND / STATEN ISLAND'
            WHEN TRY_CAST(z.zipcode AS HUGEINT) BETWEEN 10451 AND 10475 THEN 'BRONX'
            WHEN TRY_CAST(z.zipcode AS HUGEINT) BETWEEN 11201 AND 11256 THEN 'BROOKLYN'
            ELSE 'QUEENS' END AS borough,
       coalesce(f.n, 0) AS fires, coalesce(h.n, 0) AS hydrants,
       CASE WHEN coalesce(h.n, 0) > 0 THEN coalesce(f.n, 0) / h.n END AS fires_per_hydrant
FROM (SELECT DISTINCT zipcode FROM zip_areas) z
LEFT JOIN (SELECT zipcode, count(*) AS n FROM fire_incident
           WHERE year(incident_datetime) BETWEEN 2011 AND 2020 GROUP BY zipcode) f ON z.zipcode = f.zipcode
LEFT JOIN (SELECT zipcode, count(*) AS n FROM hydrants GROUP BY zipcode) h ON z.zipcode = h.zipcode"""
INSPECTION_RECENCY_BY_ZIP_SQL = """
SELECT z.zipcode, i.last_inspection, coalesce(i.n, 0) AS inspections,
       CAST(date_diff('day', i.last_inspection, (SELECT max(insp_date) FROM inspection))
            AS INTEGER) AS days_since_inspection,
       coalesce(f.n, 0) AS fires
FROM (SELECT DISTINCT zipcode FROM zip_areas) z
LEFT JOIN (SELECT zipcode, max(insp_date) AS last_inspection, count(*) AS n FROM inspection
           WHERE zipcode IS NOT NULL GROUP BY zipcode) i ON z.zipcode = i.zipcode
LEFT JOIN (SELECT zipcode, count(*) AS n FROM fire_incident
           WHERE year(incident_datetime) BETWEEN 2011 AND 2020 GROUP BY zipcode) f ON z.zipcode = f.zipcode"""
