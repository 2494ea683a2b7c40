"""Reports that compare ZIP areas and streets: fire hot spots, service by income, and fires beside inspections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.text import control_trim, five_digits, normalize_address
from cinderlake.operators.aggregate import count_by, exact_median
from cinderlake.operators.cleaning import inspection_fields
from cinderlake.plans.catalog import FireData
from cinderlake.plans.fires import fires_in_period, latest_fire_incidents
from cinderlake.session import work_dir

INCOME_GROUPS = 5


def neighbouring_areas(areas: DataFrame) -> DataFrame:
    """zipcode and neighbour for every two ZIPs whose rings have a corner in common, in both orders.

    Corners on one border lie between the same ZIPs, so those are first made one row for the whole border.
    """
    corners = areas.select("zipcode", F.inline("ring")).filter("lon IS NOT NULL AND lat IS NOT NULL")
    meeting = corners.groupBy("lon", "lat").agg(F.array_sort(F.collect_set("zipcode")).alias("zipcodes"))
    borders = meeting.filter(F.size("zipcodes") > 1).select("zipcodes").distinct()
    return borders.select("zipcodes", F.explode("zipcodes").alias("zipcode")).select(
        "zipcode", F.explode("zipcodes").alias("neighbour")).filter("zipcode <> neighbour").distinct()


def getis_ord(total: Column, k: Column, n: int, mean: float, deviation: float) -> Column:
    """The Gi* score of ``total``, a sum over ``k`` of ``n`` values; NULL if that is all of them."""
    return F.when(k < n, (total - k * mean) / (deviation * F.sqrt((n * k - k * k) / (n - 1))))


def fire_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP with residents: fires of 2011-2020, their rate, and how unusual the rate is there and next door.

    High scores mark hot spots, low ones cold spots. The rates, one row per ZIP, are stored once before
    their mean and spread are taken.
    """
    work_dir(spark)
    data = FireData(spark, data_dir)
    areas = data.raw.zip_areas
    residents = data.decennial.filter("population > 0").select("zipcode", "population")
    fires = count_by(fires_in_period(latest_fire_incidents(spark, data_dir)), ["zipcode"], "fires")
    rates = areas.select("zipcode").distinct().join(residents, "zipcode").join(fires, "zipcode", "left").select(
        "zipcode", F.coalesce("fires", F.lit(0)).alias("fires"),
        (F.coalesce("fires", F.lit(0)) * 1000 / F.col("population")).alias("rate")).checkpoint()
    n, mean, deviation, lowest, highest = rates.agg(
        F.count("rate"), F.avg("rate"), F.stddev_pop("rate"), F.min("rate"), F.max("rate")).first()
    nearby = neighbouring_areas(areas).join(rates.select(F.col("zipcode").alias("neighbour"), F.col("rate").alias("near")), "neighbour")
    nearby = nearby.groupBy("zipcode").agg(F.count(F.lit(1)).alias("neighbours"), F.sum("near").alias("near"))
    neighbours = F.coalesce("neighbours", F.lit(0))
    total = F.col("rate") + F.coalesce("near", F.lit(0.0))
    score = F.lit(None).cast("double") if lowest == highest else getis_ord(total, neighbours + 1, n, mean, deviation)
    return rates.join(nearby, "zipcode", "left").select("zipcode", "fires", "rate", neighbours.alias("neighbours"), score.alias("score"))


def fire_service_by_income_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and fifth of the ZIPs by mean income: fires, median response time and inspections.

    Fires are counted per ZIP, year and response time before they meet the incomes.
    """
    data = FireData(spark, data_dir)
    by_income = Window.partitionBy("year").orderBy("mean_income", "zipcode")
    zips = data.census.filter("mean_income > 0").select(
        "year", "zipcode", "tot_pop", F.ntile(INCOME_GROUPS).over(by_income).alias("income_group"))
    group = ["year", "income_group"]
    fires = count_by(latest_fire_incidents(spark, data_dir),
                     ["zipcode", F.year("incident_datetime").alias("year"), "response_time_seconds"], "n")
    response = exact_median(zips.join(fires, ["year", "zipcode"]), group, "response_time_seconds", count_name="fires",
                            median_name="median_response_seconds", weight="n")
    inspections = count_by(data.inspections, ["zipcode", "year"], "inspections")
    totals = zips.join(inspections, ["year", "zipcode"], "left").groupBy(*group).agg(
        F.count(F.lit(1)).alias("zipcodes"), F.sum("tot_pop").alias("residents"),
        F.coalesce(F.sum("inspections"), F.lit(0)).alias("inspections"))
    fires = F.coalesce("fires", F.lit(0))
    return totals.join(response, group, "left").select(
        *group, "zipcodes", "residents", fires.alias("fires"), "inspections",
        F.try_divide(fires * 1000, F.col("residents")).alias("fires_per_1000_residents"), "median_response_seconds")


def premise_street(address: Column) -> Column:
    """The street of a premise's address: no house number, nothing after a comma, road words abbreviated."""
    return F.regexp_replace(normalize_address(F.substring_index(address, ",", 1)), "^[0-9][^ ]* ?", "")


def fires_and_inspections_by_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP and street: fires, inspected accounts, the last inspection and the fires since then.

    A fire at a crossing counts for each of its streets. Fires are counted per day first, so a street
    with most of them brings one row a day to the join.
    """
    street = ["zipcode", "street"]
    fires = latest_fire_incidents(spark, data_dir).filter("zipcode IS NOT NULL").select(
        "zipcode", F.to_date("incident_datetime").alias("day"),
        F.explode(F.array_distinct(F.split("alarm_location", " & "))).alias("street"))
    kept, (insp_date, *_) = inspection_fields()
    postcode = control_trim(F.col("postcode"))
    raw = FireData(spark, data_dir).raw.inspection_raw
    accounts = (raw.filter(~F.coalesce(F.col("alpha").startswith("alpha"), F.lit(False)) & five_digits(postcode))
                .select(postcode.alias("zipcode"), premise_street(F.col("premise_address")).alias("street"), "acct_id",
                        F.when(kept, insp_date).alias("insp_date"))
                .filter("street <> ''").groupBy(*street)
                .agg(F.countDistinct("acct_id").alias("accounts"), F.max("insp_date").alias("last_inspection")))
    since = F.col("last_inspection").isNull() | (F.col("day") > F.col("last_inspection"))
    return count_by(fires.filter("street <> ''"), [*street, "day"], "n").join(accounts, street, "full").groupBy(*street).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("fires"), F.coalesce(F.max("accounts"), F.lit(0)).alias("accounts"),
        F.max("last_inspection").alias("last_inspection"),
        F.coalesce(F.sum(F.when(since, F.col("n"))), F.lit(0)).alias("fires_since"))
