"""Borough dictionaries and ZIP-range borough lookup for New York City."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical borough names, in the order Manhattan, Bronx, Brooklyn, Queens, Staten Island.
BOROUGHS = ("MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "RICHMOND / STATEN ISLAND")

# Hydrant files code the borough as a digit 1-5 in the order above.
HYDRANT_DIGITS = {"1": "Manhattan", "2": "Bronx", "3": "Brooklyn", "4": "Queens", "5": "Staten Island"}

# Title-case hydrant names to canonical names.
TITLE_TO_CANONICAL = {
    "Manhattan": "MANHATTAN", "Bronx": "BRONX", "Brooklyn": "BROOKLYN",
    "Queens": "QUEENS", "Staten Island": "RICHMOND / STATEN ISLAND",
}

# Two-letter inspection codes to canonical names.
INSPECTION_CODES = {
    "MN": "MANHATTAN", "BX": "BRONX", "BK": "BROOKLYN", "QN": "QUEENS",
    "SI": "RICHMOND / STATEN ISLAND",
}

# Inclusive ZIP ranges of four boroughs; every other ZIP number counts as Queens.
ZIP_RANGES = (
    (10001, 10282, "MANHATTAN"),
    (10301, 10314, "RICHMOND / STATEN ISLAND"),
    (10451, 10475, "BRONX"),
    (11201, 11256, "BROOKLYN"),
)
ZIP_DEFAULT_BOROUGH = "QUEENS"


def decode(col: Column, mapping: dict[str, str]) -> Column:
    """Look a value up in a literal dictionary, case-sensitively; unknown values give NULL."""
    literal = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(literal, col)


def zip_to_borough(zipcode: Column, ranges=ZIP_RANGES, default: str = ZIP_DEFAULT_BOROUGH) -> Column:
    """Borough of a ZIP code by numeric range; NULL when the ZIP is not a number."""
    number = zipcode.try_cast("decimal(38,0)")
    expr = None
    for lo, hi, name in ranges:
        cond = number.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(number.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(default)))
