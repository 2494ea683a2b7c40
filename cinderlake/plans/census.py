"""Census tables and reports that set income, population and housing beside fires.

Fires are counted per borough, ZIP or (ZIP, year) before they meet the census side,
so every join combines two summaries keyed by place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.operators import census as ops
from cinderlake.operators.aggregate import count_by
from cinderlake.plans.catalog import FireData
from cinderlake.plans.fires import FIRST_YEAR, LAST_YEAR, fires_in_period, period_counts


def clean_mean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean household income per ZIP, overall and for three groups."""
    return FireData(spark, data_dir).mean_income


def clean_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly median household income per ZIP, overall and for three groups."""
    return FireData(spark, data_dir).median_income


def clean_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly population totals and 18 age bands by sex per ZIP."""
    return FireData(spark, data_dir).age_sex


def combine_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census table: one row per (year, ZIP) with income, population and borough."""
    return FireData(spark, data_dir).census


def combine_decennial(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decennial table: 2020 population and housing units per ZIP."""
    return FireData(spark, data_dir).decennial


def income_extremes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the lowest and highest ZIP mean income and the ZIP holding each."""
    return ops.income_extremes_by_year(FireData(spark, data_dir).mean_income)


def housing_and_fires(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                      last: int = LAST_YEAR) -> DataFrame:
    """Per borough: 2020 population and housing beside fires and dwelling fires."""
    data = FireData(spark, data_dir)
    people = data.decennial.groupBy("borough").agg(
        F.sum("population").alias("total_pop"), F.sum("housing_units").alias("total_housing"))
    return people.join(period_counts(data.fires_in(first, last), first, last), "borough", "inner").select(
        "borough", "total_pop", "total_housing", "total_incident", "housing_fire_incidents")


def income_and_fires(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                     last: int = LAST_YEAR, years_in_panel: int = 10) -> DataFrame:
    """Per borough: each income column summed over all census rows and divided by ten,
    beside fires with a ZIP in the period. The sum runs over ZIPs and years, so it
    is a yearly sum over ZIPs rather than a mean per ZIP."""
    data = FireData(spark, data_dir)
    cols = ops.MEAN_COLUMNS + ops.MEDIAN_COLUMNS
    income = data.census.groupBy("borough").agg(
        *[(F.sum(c) / years_in_panel).alias(c) for c in cols])
    fires = period_counts(data.fires_in(first, last), first, last).select("borough", "total_incident")
    return income.join(fires, "borough", "inner").select("borough", *cols, "total_incident")


def weighted_income_and_fires(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                              last: int = LAST_YEAR) -> DataFrame:
    """Per borough: population-weighted mean income and plain average median income,
    beside fires with a ZIP in the period."""
    data = FireData(spark, data_dir)
    weight = F.sum("tot_pop")
    income = data.census.groupBy("borough").agg(
        F.when(weight != 0, F.sum(F.col("mean_income") * F.col("tot_pop")) / weight).alias("mean_income"),
        F.avg("median_income").alias("median_income"))
    fires = period_counts(data.fires_in(first, last), first, last).select("borough", "total_incident")
    return income.join(fires, "borough", "inner").select("borough", "mean_income", "median_income",
                                                         "total_incident")


def fires_per_zip_year(fires: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Fires with a ZIP per (zipcode, year) within the period."""
    return count_by(fires_in_period(fires, first, last).filter(F.col("zipcode").isNotNull())
                    .withColumn("year", F.year("incident_datetime")), ["zipcode", "year"], "fires")


def fires_per_zip(fires: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Fires with a ZIP per zipcode within the period."""
    return count_by(fires_in_period(fires, first, last).filter(F.col("zipcode").isNotNull()),
                    ["zipcode"], "fires")


def fires_per_capita_by_zip_year(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                                 last: int = LAST_YEAR) -> DataFrame:
    """Fires per 1,000 residents for every census ZIP and year of the period."""
    data = FireData(spark, data_dir)
    census = data.census.filter(F.col("year").between(first, last)).select("year", "zipcode", "tot_pop")
    fires = fires_per_zip_year(data.fires_in(first, last), first, last)
    joined = census.join(fires, ["zipcode", "year"], "left")
    count = F.coalesce(F.col("fires"), F.lit(0))
    return joined.select(
        "year", "zipcode", count.alias("fires"), "tot_pop",
        F.when(F.col("tot_pop") != 0, count * 1000.0 / F.col("tot_pop")).alias("fires_per_1000"))


def age_groups_and_fires_by_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children under 15 and residents of 65 and over per ZIP and year beside its fires.

    If a ZIP repeats within a year, the row whose counts, compared in order with NULL lowest, are
    greatest counts.
    """
    def people(first: int, last: int) -> Column:
        known = F.filter(F.slice("age_bands.total", first + 1, last - first + 1), lambda n: n.isNotNull())
        return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0).cast("long"), lambda total, n: total + n))

    data = FireData(spark, data_dir)
    ages = data.age_sex.select("year", "zipcode", F.struct(
        "tot_pop", people(0, 2).alias("tot_children"), people(13, 17).alias("tot_oldies")).alias("people"))
    ages = ages.groupBy("year", "zipcode").agg(F.max("people").alias("people")).select("year", "zipcode", "people.*")
    fires = count_by(data.fires.withColumn("year", F.year("incident_datetime")), ["zipcode", "year"], "fires")
    return ages.join(fires, ["year", "zipcode"], "left").select(
        "year", "zipcode", "tot_pop", "tot_children", "tot_oldies",
        F.try_divide(F.col("tot_children") + F.col("tot_oldies"), F.col("tot_pop")).alias("vulnerable_share"),
        F.coalesce("fires", F.lit(0)).alias("fires"))


def fires_per_housing_unit_by_zip(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                                  last: int = LAST_YEAR) -> DataFrame:
    """Fires in the period per 1,000 housing units for every decennial ZIP."""
    data = FireData(spark, data_dir)
    joined = data.decennial.select("zipcode", "housing_units").join(
        fires_per_zip(data.fires_in(first, last), first, last), "zipcode", "left")
    count = F.coalesce(F.col("fires"), F.lit(0))
    units = F.col("housing_units")
    return joined.select(
        "zipcode", count.alias("fires"), "housing_units",
        F.when(units.isNotNull() & (units != 0), count * 1000.0 / units).alias("fires_per_1000_units"))


def income_fire_correlation_by_year(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                                    last: int = LAST_YEAR) -> DataFrame:
    """Per year, the Pearson correlation across ZIPs of mean income and fire count.

    Observations are the year's census rows with a positive mean income; ZIPs
    without fires count 0 fires.
    """
    data = FireData(spark, data_dir)
    census = data.census.filter(F.col("year").between(first, last)).select("year", "zipcode", "mean_income")
    joined = census.join(fires_per_zip_year(data.fires_in(first, last), first, last), ["zipcode", "year"], "left")
    used = F.col("mean_income") > 0
    x = F.when(used, F.col("mean_income"))
    y = F.when(used, F.coalesce(F.col("fires"), F.lit(0)).cast("double"))
    per_year = joined.groupBy("year").agg(F.count(x).alias("zip_count"), F.corr(x, y).alias("_r"))
    r = F.col("_r")
    return per_year.select(
        "year", "zip_count",
        F.when((F.col("zip_count") >= 2) & r.isNotNull() & ~F.isnan(r), r).alias("correlation"))


# DuckDB statements of the same reports over the cleaned tables (see catalog.standalone_sql).
CLEAN_MEAN_INCOME_SQL = "SELECT * FROM mean_income"
CLEAN_MEDIAN_INCOME_SQL = "SELECT * FROM median_income"
CLEAN_AGE_SEX_SQL = "SELECT * FROM age_sex"
COMBINE_CENSUS_SQL = "SELECT * FROM census"
COMBINE_DECENNIAL_SQL = "SELECT * FROM decennial"
INCOME_EXTREMES_BY_YEAR_SQL = """
SELECT y.year, y.lo AS min_mean_income,
       (SELECT min(m.zipcode) FROM mean_income m WHERE m.year = y.year AND m.mean_income = y.lo) AS min_zipcode,
       y.hi AS max_mean_income,
       (SELECT min(m.zipcode) FROM mean_income m WHERE m.year = y.year AND m.mean_income = y.hi) AS max_zipcode
FROM (SELECT year, min(mean_income) AS lo, max(mean_income) AS hi FROM mean_income
      WHERE mean_income IS NOT NULL GROUP BY year) y"""
FIRES_PER_CAPITA_BY_ZIP_YEAR_SQL = """
SELECT c.year, c.zipcode, coalesce(f.n, 0) AS fires, c.tot_pop,
       CASE WHEN c.tot_pop <> 0 THEN coalesce(f.n, 0) * 1000.0 / c.tot_pop END AS fires_per_1000
FROM census c
LEFT JOIN (SELECT zipcode, year(incident_datetime) AS year, count(*) AS n FROM fire_incident
           WHERE zipcode IS NOT NULL GROUP BY ALL) f ON c.zipcode = f.zipcode AND c.year = f.year
WHERE c.year BETWEEN 2011 AND 2020"""
FIRES_PER_HOUSING_UNIT_BY_ZIP_SQL = """
SELECT d.zipcode, coalesce(f.n, 0) AS fires, d.housing_units,
       CASE WHEN d.housing_units <> 0 THEN coalesce(f.n, 0) * 1000.0 / d.housing_units END AS fires_per_1000_units
FROM decennial d
LEFT JOIN (SELECT zipcode, count(*) AS n FROM fire_incident
           WHERE year(incident_datetime) BETWEEN 2011 AND 2020 GROUP BY zipcode) f ON d.zipcode = f.zipcode"""
INCOME_FIRE_CORRELATION_BY_YEAR_SQL = """
SELECT c.year, count(*) FILTER (WHERE c.mean_income > 0) AS zip_count,
       CASE WHEN count(*) FILTER (WHERE c.mean_income > 0) >= 2
            THEN corr(coalesce(f.n, 0), c.mean_income) FILTER (WHERE c.mean_income > 0) END AS correlation
FROM census c
LEFT JOIN (SELECT zipcode, year(incident_datetime) AS year, count(*) AS n FROM fire_incident
           WHERE zipcode IS NOT NULL GROUP BY ALL) f ON c.zipcode = f.zipcode AND c.year = f.year
WHERE c.year BETWEEN 2011 AND 2020 GROUP BY c.year"""
