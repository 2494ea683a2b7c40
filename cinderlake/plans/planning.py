"""Reports for planning crews, engines, inspections and arson inquiries, over each fire's latest version.

Running totals and series are worked out in two steps, first within days or months and then over
their summaries, so a borough or alarm box with most of the fires never has to fit one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.places import BOROUGHS
from cinderlake.operators.aggregate import count_by, count_if, exact_median
from cinderlake.plans.catalog import FireData
from cinderlake.plans.fires import latest_fire_incidents

STRUCTURAL = "Structural Fires"
DAYS_IN_YEAR = 365
FORECAST_DAYS = 28
#: The forecast learns from this many weeks, and leans on the borough's mean day as if on so many more.
HISTORY_WEEKS, PRIOR_WEEKS = 52, 8


def timed_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every fire whose time is known."""
    return latest_fire_incidents(spark, data_dir).filter(F.col("incident_datetime").isNotNull())


def lasting_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every fire that closed after it began."""
    return timed_fires(spark, data_dir).filter("incident_close_time > incident_datetime")


def engines_in_use(fires: DataFrame) -> DataFrame:
    """borough and time of every moment at which a fire starts, with the fires then in progress and their engines.

    A fire is in progress, and holds its engines, from its start up to, but not including, its close.
    """
    ends = F.array(*[F.struct(F.col(time).alias("time"), (F.col("engines_assigned") * sign).alias("engines"), F.lit(sign).alias("fires"))
                     for time, sign in (("incident_datetime", 1), ("incident_close_time", -1))])
    changes = (fires.select("borough", F.inline(ends)).groupBy("borough", "time")
               .agg(F.sum("engines").alias("engines"), F.sum("fires").alias("fires"), F.max("fires").alias("starts"))
               .withColumn("day", F.to_date("time")))
    earlier_days = Window.partitionBy("borough").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    until_now = Window.partitionBy("borough", "day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    carried = changes.groupBy("borough", "day").agg(F.sum("engines").alias("engines"), F.sum("fires").alias("fires")).select(
        "borough", "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in ("engines", "fires")])
    in_use = changes.join(carried, ["borough", "day"]).select(
        "borough", "time", "starts", *[(F.col(f"{c}_before") + F.sum(c).over(until_now)).alias(c) for c in ("engines", "fires")])
    return in_use.filter("starts > 0").drop("starts")


def peak_engine_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and year, the most engines out on fires at one moment, the first such moment, and
    the fires in progress then."""
    peak = F.min(F.struct((-F.col("engines")).alias("engines"), "time", "fires")).alias("peak")
    in_use = engines_in_use(lasting_fires(spark, data_dir))
    return in_use.groupBy("borough", F.year("time").alias("year")).agg(peak).select(
        "borough", "year", (-F.col("peak.engines")).alias("peak_engines"), F.col("peak.time").alias("peak_time"),
        F.col("peak.fires").alias("fires_in_progress"))


def response_time_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and number of other fires in progress there when one starts: fires, mean and exact median response time."""
    fires = lasting_fires(spark, data_dir)
    load = engines_in_use(fires).select("borough", F.col("time").alias("incident_datetime"), (F.col("fires") - 1).alias("other_fires"))
    return exact_median(fires.join(load, ["borough", "incident_datetime"]), ["borough", "other_fires"], "response_time_seconds",
                        count_name="fires", mean_name="mean_response_seconds", median_name="median_response_seconds")


def join_close_runs(runs: DataFrame, keys: list, longest_pause: timedelta) -> DataFrame:
    """Join runs of fires that follow each other within the pause; ``runs`` of one key must not overlap."""
    in_order = Window.partitionBy(*keys).orderBy("first_fire")
    opens = F.col("first_fire") > F.lag("last_fire").over(in_order) + F.lit(longest_pause)
    numbered = runs.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn(
        "series", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "series").agg(
        F.min("first_fire").alias("first_fire"), F.max("last_fire").alias("last_fire"), F.sum("fires").alias("fires"),
        F.sum("structural_fires").alias("structural_fires")).drop("series")


def fire_series_by_alarm_box(spark: SparkSession, data_dir: str, longest_pause: timedelta = timedelta(days=7),
                             least_fires: int = 3) -> DataFrame:
    """Series of fires at one alarm box, each at most ``longest_pause`` after the one before, as leads for
    arson inquiries; series of fewer than ``least_fires`` are left out."""
    box = ["borough", "alarm_box_number"]
    moments = timed_fires(spark, data_dir).groupBy(*box, F.col("incident_datetime").alias("first_fire")).agg(
        F.count(F.lit(1)).alias("fires"), count_if(F.col("incident_class_group") == STRUCTURAL).alias("structural_fires"))
    moments = moments.withColumns({"last_fire": F.col("first_fire"), "month": F.trunc("first_fire", "month")})
    monthly = join_close_runs(moments, [*box, "month"], longest_pause)
    return join_close_runs(monthly, box, longest_pause).filter(F.col("fires") >= least_fires).select(
        *box, "first_fire", "last_fire", "fires", "structural_fires")


def fires_near_days(spark: SparkSession, data_dir: str, moments: DataFrame, days: int) -> DataFrame:
    """zipcode, day and the fires there in the ``days`` days before and after, for each zipcode and day of ``moments``.

    Fires are counted per ZIP and day first, so a window never holds more rows than there are days. Days
    on which a fire started are in the result too.
    """
    fires = count_by(timed_fires(spark, data_dir), ["zipcode", F.to_date("incident_datetime").alias("day")], "fires")
    daily = (fires.unionByName(moments.select("zipcode", "day", F.lit(0).cast("long").alias("fires")))
             .groupBy("zipcode", "day").agg(F.sum("fires").alias("fires")))
    near = Window.partitionBy("zipcode").orderBy(F.unix_date("day"))
    return daily.select("zipcode", "day", *[F.coalesce(F.sum("fires").over(near.rangeBetween(*span)), F.lit(0)).alias(name)
                                            for name, span in (("before", (-days, -1)), ("after", (1, days)))])


def fires_around_inspections(spark: SparkSession, data_dir: str, days: int = DAYS_IN_YEAR) -> DataFrame:
    """Per borough and status of inspections: fires in the same ZIP in the ``days`` days before and after them."""
    inspections = FireData(spark, data_dir).inspections.filter(F.col("zipcode").isNotNull())
    inspections = count_by(inspections, ["zipcode", F.col("insp_date").alias("day"), "borough", "status"], "inspections")
    around = fires_near_days(spark, data_dir, inspections, days)
    totals = inspections.join(around, ["zipcode", "day"]).groupBy("borough", "status").agg(
        F.sum("inspections").alias("inspections"), F.sum(F.col("inspections") * F.col("before")).alias("fires_before"),
        F.sum(F.col("inspections") * F.col("after")).alias("fires_after"))
    return totals.withColumn("change", F.try_divide(F.col("fires_after") - F.col("fires_before"), F.col("fires_before")))


def fire_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fires per borough: the last four weeks beside a forecast made before them, and the next four weeks.

    The forecast is the borough's mean for that day of the week over the year before, drawn towards
    its mean day. Days with fires are first counted, so everything after works on one row per day.
    """
    fires = timed_fires(spark, data_dir).filter(F.col("borough").isin(*BOROUGHS))
    daily = count_by(fires, ["borough", F.to_date("incident_datetime").alias("day")], "actual_fires")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    span = 2 * FORECAST_DAYS if last else 0
    last = F.lit(last).cast("date")
    trained_to = F.when(F.col("day") > last, last).otherwise(F.date_sub(last, FORECAST_DAYS)).alias("trained_to")
    days = spark.range(span).select(F.date_add(last, F.col("id").cast("int") - FORECAST_DAYS + 1).alias("day"),
                                    F.explode(F.array(*map(F.lit, BOROUGHS))).alias("borough")).select("*", trained_to)
    history = daily.withColumn("trained_to", F.explode(F.array(last, F.date_sub(last, FORECAST_DAYS)))).filter(
        (F.col("day") <= F.col("trained_to")) & (F.col("day") > F.date_sub("trained_to", 7 * HISTORY_WEEKS)))
    learned = history.groupBy("borough", "trained_to").agg(F.sum("actual_fires").alias("total"), F.array(*[
        F.coalesce(F.sum(F.when(F.weekday("day") == i, F.col("actual_fires"))), F.lit(0)) for i in range(7)]).alias("by_weekday"))
    weeks = F.least(F.lit(HISTORY_WEEKS), F.greatest(F.lit(1), F.datediff("trained_to", F.lit(first).cast("date")) + 1) / 7)
    of_weekday = F.get("by_weekday", F.weekday("day")) + PRIOR_WEEKS * F.col("total") / (7 * weeks)
    return days.join(learned, ["borough", "trained_to"], "left").join(daily, ["borough", "day"], "left").select(
        "borough", "day", F.when(F.col("day") <= last, F.coalesce("actual_fires", F.lit(0))).alias("actual_fires"),
        F.coalesce(of_weekday / (weeks + PRIOR_WEEKS), F.lit(0.0)).alias("predicted_fires"))
