"""Statistics computed as Spark aggregates: least squares and correlation.

A least-squares fit needs only the means and the covariance matrix of its columns,
which Spark computes in one distributed pass with numerically stable, mergeable
aggregates. The driver then solves a k x k system, k being the number of features,
so nothing that grows with the data leaves the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

COEFFICIENT_SCHEMA = StructType([
    StructField("term", StringType(), False),
    StructField("coefficient", DoubleType(), True),
    StructField("n_obs", LongType(), False),
])

# Smallest eigenvalue of the feature correlation matrix below which the features
# count as collinear.
COLLINEAR_TOLERANCE = 1e-10


def moments(df: DataFrame, y: str, features) -> dict:
    """Count, means and population covariances of ``y`` and ``features`` in one pass."""
    cols = [*features, y]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(a, cols[j]).alias(f"c_{i}_{j}"))
    row = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).agg(*aggs).first()
    k = len(cols)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"c_{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    means = np.array([np.nan if row[f"m_{i}"] is None else row[f"m_{i}"] for i in range(k)])
    return {"n": row["n"], "means": means, "cov": cov}


def solve_ols(stats: dict, n_features: int):
    """Intercept and slopes from moments, or None when the fit is not unique."""
    n, means, cov = stats["n"], stats["means"], stats["cov"]
    if n <= n_features or not np.all(np.isfinite(cov)):
        return None
    sxx = cov[:n_features, :n_features]
    sxy = cov[:n_features, n_features]
    scale = np.sqrt(np.diag(sxx))
    if np.any(scale <= 0):
        return None
    corr = sxx / np.outer(scale, scale)
    if np.linalg.eigvalsh(corr).min() < COLLINEAR_TOLERANCE:
        return None
    slopes = np.linalg.solve(corr, sxy / scale) / scale
    intercept = means[n_features] - slopes @ means[:n_features]
    return [float(intercept), *[float(b) for b in slopes]]


def ols(df: DataFrame, y: str, features, intercept_name: str = "intercept") -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept and ``features``.

    Returns one row per term with its coefficient and the number of observations;
    every coefficient is NULL when the features are collinear.
    """
    stats = moments(df, y, list(features))
    coefs = solve_ols(stats, len(features))
    terms = [intercept_name, *features]
    values = coefs if coefs is not None else [None] * len(terms)
    rows = [(t, v, int(stats["n"])) for t, v in zip(terms, values)]
    return df.sparkSession.createDataFrame(rows, COEFFICIENT_SCHEMA)
