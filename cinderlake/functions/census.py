"""Census value expressions: ZIP labels, suppression markers and share-to-count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suppression markers that mean "no value" and are read as 0, per census measure.
MEAN_INCOME_MARKERS = ("N", "-")
MEDIAN_INCOME_MARKERS = ("**", "-", "(X)")
AGE_SEX_MARKERS = ("**", "-")
# Top code of median income, quotes included, and the value it stands for.
MEDIAN_TOP_CODE = ('"250,000+"', 250000.0)
# Plain decimal numbers; words such as NaN and type suffixes are none.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def zip_from_label(label: Column) -> Column:
    """Second space-separated token of a geography label such as 'ZCTA5 10001'."""
    token = F.get(F.split(label, " "), 1)
    return F.when(token != F.lit(""), token)


def census_number(text: Column, markers=(), top_code=None, to: str = "double") -> Column:
    """Read a census cell: markers become 0, a top code its value, other non-numbers NULL."""
    expr = F.when(text.isin(*markers), F.lit(0).cast(to)) if markers else None
    if top_code is not None:
        code, value = top_code
        cond = text == F.lit(code)
        expr = F.when(cond, F.lit(value).cast(to)) if expr is None else expr.when(cond, F.lit(value).cast(to))
    parsed = F.when(F.trim(text).rlike(NUMBER), text.try_cast(to))
    return parsed if expr is None else expr.otherwise(parsed)


def integer_cell(text: Column, to: str = "int") -> Column:
    """A cell holding a whole number (optional sign, digits); anything else is NULL."""
    return F.when(F.coalesce(F.trim(text).rlike(r"^[+-]?[0-9]+\z"), F.lit(False)), text.try_cast(to))


def share_cell(text: Column) -> Column:
    """A percentage as an exact decimal; digits beyond the 21st decimal can't change a head count and are cut off."""
    return F.regexp_replace(text, r"(\.[0-9]{21})[0-9]+", "$1").try_cast("decimal(27,21)")


def share_to_count(share: Column, base: Column, scale: int = 100) -> Column:
    """Head count from a percentage share of a base, floor(share * base / scale), exact in decimal."""
    product = F.floor(share.cast("decimal(27,21)") * base.cast("decimal(10,0)")).cast("long")
    return F.call_function("div", product, F.lit(scale).cast("long"))
