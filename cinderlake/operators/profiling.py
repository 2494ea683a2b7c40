"""Data-quality profilers for the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinderlake.functions.text import any_contains, is_missing
from cinderlake.operators.aggregate import count_by
from cinderlake.operators.cleaning import line_would_split

WRONG_SCHEMA = "Rows with incorrect schema"
# Order in which borough names are searched for; the first one found labels a row.
MENTION_ORDER = ("BRONX", "MANHATTAN", "BROOKLYN", "QUEENS", "RICHMOND / STATEN ISLAND")


def first_defect(df: DataFrame, last_column: str = "other_units_assigned_quantity"):
    """Each row's first defect: a wrong field count, else the upper-case name of the
    first column (in table order) that is NULL or empty; NULL for a clean row."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    last = F.col(last_column)
    wrong_width = (is_missing(last) if last_column in text else last.isNull()) | line_would_split(df)
    expr = F.when(wrong_width, F.lit(WRONG_SCHEMA))
    for name in df.columns:
        col = F.col(name)
        expr = expr.when(is_missing(col) if name in text else col.isNull(), F.lit(name.upper()))
    return expr


def profile_first_defect(raw: DataFrame) -> DataFrame:
    """Rows per first defect; rows without one are not counted."""
    labelled = raw.select(first_defect(raw).alias("defect")).filter(F.col("defect").isNotNull())
    return count_by(labelled, ["defect"], "row_count")


def borough_mention(fields) -> F.Column:
    """The first borough name, in search order, found as a substring of any field."""
    expr = None
    for name in MENTION_ORDER:
        cond = any_contains(fields, name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def profile_mentions(raw: DataFrame, keep: F.Column, cleaned: list[F.Column]) -> DataFrame:
    """Rows per borough mentioned in any raw field ('raw'), and in any field of the cleaned rows ('clean').

    Both stages are labelled in one scan; ``keep`` says which raw rows cleaning keeps.
    """
    found = [("raw", borough_mention([F.col(name) for name in raw.columns])),
             ("clean", F.when(keep, borough_mention([field.cast("string") for field in cleaned])))]
    stages = F.array(*[F.struct(F.lit(stage).alias("stage"), borough.alias("borough")) for stage, borough in found])
    labelled = raw.select(F.inline(stages)).filter(F.col("borough").isNotNull())
    return count_by(labelled, ["stage", "borough"], "row_count")


def duplicate_ids(raw: DataFrame, id_col: str = "starfire_incident_id") -> DataFrame:
    """Ids found in more than one row, with their rows and distinct versions.

    Versions are whole rows compared on every column, NULL equal to NULL. Rows are grouped by two 64-bit
    hashes of all columns, in and against their order, so their texts are not shuffled. Among a billion
    versions of one id, the odds that any two share both hashes are below one in 10^20. Rows without an id
    are left out.
    """
    # A hash skips NULLs, so it also gets which columns are NULL.
    fields = [*raw.columns, *[F.col(name).isNull() for name in raw.columns]]
    version = F.xxhash64(*fields).alias("_forward"), F.xxhash64(*reversed(fields)).alias("_backward")
    versions = raw.filter(F.col(id_col).isNotNull()).groupBy(id_col, *version).agg(F.count(F.lit(1)).alias("_rows"))
    return versions.groupBy(id_col).agg(
        F.sum("_rows").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions")).filter("row_count > 1")
