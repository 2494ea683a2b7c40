"""Models: weather and place regressions, response times, the risk of failed inspections, hydrant clusters.

Fits run on Spark: regressions as one aggregation of moments, the response-time
model and the clusters with Spark ML estimators that train over partitions.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.places import BOROUGHS
from cinderlake.functions.text import control_trim
from cinderlake.operators.cleaning import inspection_fields
from cinderlake.operators.stats import ols
from cinderlake.plans.catalog import FireData
from cinderlake.plans.overview import zip_fire_safety_profile
from cinderlake.plans.planning import DAYS_IN_YEAR, fires_near_days
from cinderlake.plans.weather import fires_per_hour, join_fires_weather
from cinderlake.session import work_dir

WEATHER_TERMS = ("temperature", "precipitation", "windspeed")
PLACE_TERMS = ("income_thousands", "units_per_resident", "hydrants_per_1000", "inspections_per_1000")
#: Pull of each weight towards zero; a category needs some four times as many inspections to outweigh it.
RISK_PRIOR = 50
RISK_TERMS = ["borough", "zipcode", "permit_type", "premise_type", "council_district", "month", "height", "fires_before"]


def hourly_fire_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned weather reading with the number of fires in its hour (0 if none)."""
    data = FireData(spark, data_dir)
    per_hour = fires_per_hour(data.fires).select("hour", "fires")
    weather = data.weather
    joined = weather.join(per_hour, weather.capture_time == per_hour.hour, "left")
    return joined.select(*WEATHER_TERMS, F.coalesce(F.col("fires"), F.lit(0)).alias("fire_count"))


def fire_count_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of hourly fire counts on temperature, precipitation and wind."""
    return ols(hourly_fire_counts(spark, data_dir), "fire_count", WEATHER_TERMS)


def zip_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP profiles with fire rate and the four coverage features per resident."""
    profile = zip_fire_safety_profile(spark, data_dir)
    pop = F.col("population")
    return profile.filter((pop > 0) & F.col("avg_mean_income").isNotNull() & F.col("housing_units").isNotNull()) \
        .select(F.col("fires_per_1000_residents").alias("fire_rate"),
                (F.col("avg_mean_income") / 1000.0).alias("income_thousands"),
                (F.col("housing_units") / pop).alias("units_per_resident"),
                (F.col("hydrants") * 1000.0 / pop).alias("hydrants_per_1000"),
                (F.col("inspections") * 1000.0 / pop).alias("inspections_per_1000"))


def zip_fire_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit across ZIPs of fire rate on income, housing density and coverage."""
    return ols(zip_rate_features(spark, data_dir), "fire_rate", PLACE_TERMS)


def _in_training_set(train_share: float):
    """Deterministic split on the row's own values, so a rerun or a lost executor
    recomputes the same split and repeated rows share a side."""
    key = F.xxhash64("borough", "zipcode", "incident_class", "incident_datetime", "response_time_seconds")
    return F.pmod(key, F.lit(1000)) < F.lit(int(train_share * 1000))


def response_time_model(spark: SparkSession, data_dir: str, train_share: float = 0.8,
                        reg_param: float = 1.0, loss: str = "log") -> DataFrame:
    """Train a linear model of response time on borough, ZIP, class, hour and weather,
    and score every fire-weather pair.

    Categories are one-hot encoded, unseen values getting a slot of their own.
    Response times are heavily skewed (a few calls stay open for hours), so by
    default the model is fitted to log(1 + seconds) and predictions are mapped
    back; ``loss="huber"`` fits seconds directly with a Huber loss instead.
    ``split`` tells whether a row was used for training or held out.
    """
    data = FireData(spark, data_dir)
    weather = data.weather.select("capture_time", *WEATHER_TERMS)
    seconds = F.col("response_time_seconds").cast("double")
    rows = (join_fires_weather(data.fires, weather)
            .select("borough", F.coalesce("zipcode", F.lit("unknown")).alias("zipcode"), "incident_class",
                    "incident_datetime", F.hour("incident_datetime").alias("hour_of_day"),
                    *WEATHER_TERMS, seconds.alias("response_time_seconds"))
            .withColumn("split", F.when(_in_training_set(train_share), F.lit("train")).otherwise(F.lit("test")))
            .withColumn("label", F.log1p(seconds) if loss == "log" else seconds))
    cats = ["borough", "zipcode", "incident_class"]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats] + ["hour_of_day"],
                            outputCols=[f"{c}_vec" for c in cats] + ["hour_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["hour_vec", *WEATHER_TERMS],
                                outputCol="features", handleInvalid="keep")
    if loss == "huber":
        regression = LinearRegression(labelCol="label", predictionCol="_prediction", regParam=reg_param,
                                      loss="huber", solver="l-bfgs")
    else:
        regression = LinearRegression(labelCol="label", predictionCol="_prediction", regParam=reg_param,
                                      elasticNetParam=0.0, solver="l-bfgs")
    training = rows.filter(F.col("split") == "train").persist()
    model = Pipeline(stages=[indexer, encoder, assembler, regression]).fit(training)
    training.unpersist()
    prediction = F.expm1("_prediction") if loss == "log" else F.col("_prediction")
    return model.transform(rows).select(
        "borough", "zipcode", "incident_class", "incident_datetime", "hour_of_day", *WEATHER_TERMS,
        "response_time_seconds", prediction.alias("predicted_response_seconds"), "split")


def hydrant_service_clusters(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 7) -> DataFrame:
    """Group placed hydrants into ``k`` service clusters with k-means, keeping every
    cluster inside one borough, since a service area does not cross the water
    between boroughs.

    Points get a third coordinate that sets boroughs 10,000 km apart, so one
    k-means fit over the whole city never profits from a cluster that spans two
    boroughs. Longitude is scaled by the cosine of the city's latitude so distances
    are roughly isotropic. Each cluster reports its borough, centre, size and the
    mean and largest distance of its hydrants from the centre in kilometres.
    """
    hydrants = FireData(spark, data_dir).hydrants
    km_per_degree = 111.32
    lat0 = F.radians(F.lit(40.7))
    borough_index = F.coalesce(F.array_position(F.array(*[F.lit(b) for b in BOROUGHS]), F.col("borough")),
                               F.lit(0))
    points = hydrants.select("borough", "lon", "lat",
                             (F.col("lon") * F.cos(lat0) * km_per_degree).alias("x_km"),
                             (F.col("lat") * km_per_degree).alias("y_km"),
                             (borough_index * F.lit(10_000.0)).alias("z_km"))
    vectors = VectorAssembler(inputCols=["x_km", "y_km", "z_km"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id").fit(vectors)
    # The centre table has at most k rows, a bound set by the caller, so it is broadcast.
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, centre array<double>")
    centre = F.col("centre")
    dist = F.sqrt((F.col("x_km") - F.get(centre, 0)) ** 2 + (F.col("y_km") - F.get(centre, 1)) ** 2)
    with_centre = model.transform(vectors).join(F.broadcast(centres), "cluster_id").withColumn("dist_km", dist)
    per_cluster = with_centre.groupBy("cluster_id").agg(
        F.min("borough").alias("borough"), F.count(F.lit(1)).alias("hydrant_count"),
        F.avg("lon").alias("center_lon"), F.avg("lat").alias("center_lat"),
        F.avg("dist_km").alias("mean_distance_km"), F.max("dist_km").alias("max_distance_km"))
    return per_cluster.select("cluster_id", "borough", "center_lon", "center_lat", "hydrant_count",
                              "mean_distance_km", "max_distance_km")


def inspection_failure_risk(spark: SparkSession, data_dir: str, model_path: str | None = None, learn_before: str = "2019-01-01") -> DataFrame:
    """How likely each inspected premises is to fail, by a model learned from the inspections before ``learn_before``.

    The chance comes from what is known before the inspection: the premises' kind, permit, height and
    place, the season, and the fires in its ZIP over the year before. Categories are hashed into a fixed
    number of slots, so no list of their values is kept. The trained pipeline is saved under
    ``model_path``, by default a new folder in the session's shared one; load it with
    ``PipelineModel.load`` to score later inspections. Without inspections to learn from nothing is
    saved and every chance is one half.
    """
    shared = work_dir(spark)
    raw = FireData(spark, data_dir).raw.inspection_raw
    kept, columns = inspection_fields()
    known = [F.coalesce(control_trim(F.col(name)), F.lit("")).alias(name) for name in ("permit_type", "premise_type", "council_district")]
    floors = F.coalesce(F.col("floors").try_cast("double"), F.lit(0.0))
    rows = raw.filter(kept).select("acct_id", *columns, *known, floors.alias("floors")).withColumns({
        "failed": F.col("status").startswith("NOT"), "month": F.month("insp_date").cast("string"),
        "split": F.when(F.col("insp_date") < F.lit(learn_before).cast("date"), "train").otherwise("test")})
    before = fires_near_days(spark, data_dir, rows.select("zipcode", F.col("insp_date").alias("day")), DAYS_IN_YEAR)
    rows = rows.join(before.select("zipcode", F.col("day").alias("insp_date"), "before"), ["zipcode", "insp_date"], "left").withColumns({
        "label": F.col("failed").cast("double"), "fires_before": F.log1p(F.coalesce("before", F.lit(0))),
        "height": F.log1p(F.greatest("floors", F.lit(0.0))), **{name: F.coalesce(name, F.lit("")) for name in ("zipcode", "borough")}}).checkpoint()
    learned = rows.filter("split = 'train'")
    inspected = learned.count()
    if not inspected:
        return rows.select("acct_id", "insp_date", "failed", "split", F.lit(0.5).alias("failure_probability"))
    hasher = FeatureHasher(inputCols=RISK_TERMS, outputCol="features", numFeatures=2**12)
    regression = LogisticRegression(regParam=RISK_PRIOR / inspected, standardization=False, probabilityCol="chances")
    model = Pipeline(stages=[hasher, regression]).fit(learned)
    model.save(model_path or f"{shared}/failure-risk-{uuid.uuid4().hex}")
    return model.transform(rows).select("acct_id", "insp_date", "failed", "split",
                                        F.get(vector_to_array("chances"), 1).alias("failure_probability"))
