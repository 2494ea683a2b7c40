"""Least squares against numpy on the same observations; collinear features give NULLs."""

import numpy as np

from cinderlake.operators.stats import ols
from cinderlake.plans.models import hourly_fire_counts, zip_rate_features


def _numpy_fit(rows, y, xs):
    a = np.array([[1.0] + [float(r[x]) for x in xs] for r in rows])
    b = np.array([float(r[y]) for r in rows])
    return np.linalg.lstsq(a, b, rcond=None)[0]


def test_weather_regression_matches_numpy(spark, small_dir):
    obs = hourly_fire_counts(spark, small_dir)
    terms = ["temperature", "precipitation", "windspeed"]
    got = {r.term: (r.coefficient, r.n_obs) for r in ols(obs, "fire_count", terms).collect()}
    rows = obs.collect()
    want = _numpy_fit(rows, "fire_count", terms)
    for name, value in zip(["intercept", *terms], want):
        assert abs(got[name][0] - value) <= 1e-9 + 1e-7 * abs(value)
        assert got[name][1] == len(rows)


def test_zip_regression_matches_numpy(spark, small_dir):
    obs = zip_rate_features(spark, small_dir)
    terms = ["income_thousands", "units_per_resident", "hydrants_per_1000", "inspections_per_1000"]
    got = {r.term: r.coefficient for r in ols(obs, "fire_rate", terms).collect()}
    want = _numpy_fit(obs.collect(), "fire_rate", terms)
    for name, value in zip(["intercept", *terms], want):
        assert abs(got[name] - value) <= 1e-6 + 1e-6 * abs(value)


def test_collinear_features_give_null(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i % 3), float(i * i)) for i in range(20)],
                               "a double, b double, c double, y double")
    assert {r.coefficient for r in ols(df, "y", ["a", "b", "c"]).collect()} == {None}
    assert {r.n_obs for r in ols(df, "y", ["a", "b", "c"]).collect()} == {20}
