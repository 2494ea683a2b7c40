"""Measure bands for weather reports; the first matching range wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each band is (label, low, high, low_inclusive, high_inclusive); None means unbounded.
TEMPERATURE_BANDS = (
    ("<0", None, 0.0, False, False),
    ("0-15", 0.0, 15.0, True, True),
    ("15-30", 15.0, 30.0, False, True),
)
TEMPERATURE_OTHER = "30+"

PRECIPITATION_BANDS = (
    ("No rain", 0.0, 0.0, True, True),
    ("Light Showers", 0.1, 0.9, True, True),
    ("Moderate Showers", 1.0, 10.0, True, True),
)
PRECIPITATION_OTHER = "Heavy Showers"

WINDSPEED_BANDS = (
    ("<10", 0.0, 10.0, True, True),
    ("10-20", 10.0, 20.0, False, True),
    ("20-30", 20.0, 30.0, False, True),
    ("30-40", 30.0, 40.0, False, True),
)
WINDSPEED_OTHER = "40+"


def assign_band(col: Column, bands, other: str) -> Column:
    """Label a value with the first band it falls in, else ``other`` (NULL and NaN included)."""
    expr = None
    for label, lo, hi, lo_inc, hi_inc in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((col >= F.lit(lo)) if lo_inc else (col > F.lit(lo)))
        if hi is not None:
            cond = cond & ((col <= F.lit(hi)) if hi_inc else (col < F.lit(hi)))
        cond = F.coalesce(cond & ~F.isnan(col), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def temperature_band(col: Column) -> Column:
    return assign_band(col, TEMPERATURE_BANDS, TEMPERATURE_OTHER)


def precipitation_band(col: Column) -> Column:
    return assign_band(col, PRECIPITATION_BANDS, PRECIPITATION_OTHER)


def windspeed_band(col: Column) -> Column:
    return assign_band(col, WINDSPEED_BANDS, WINDSPEED_OTHER)
