"""Grouped summaries shared by the reports.

All of them are plain ``groupBy().agg()`` plans, so Spark aggregates partially on
the map side before the shuffle; a hot key (one ZIP can hold a tenth of all rows)
reaches the reducers as a handful of partial rows, not as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys, name: str = "count") -> DataFrame:
    """Rows per key; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_if(cond: Column) -> Column:
    """Number of rows meeting ``cond`` (0 when none does)."""
    return F.count(F.when(cond, F.lit(1)))


def status_summary(df: DataFrame, keys, status: str = "status", approved: str = "APPROVAL",
                   not_prefix: str = "NOT") -> DataFrame:
    """Counts per status within each key, then per key: the mean of those counts
    over the statuses present, their total, the count of exactly ``approved`` and
    the total of statuses starting with ``not_prefix``."""
    per_status = count_by(df, [*keys, status], "_n")
    s = F.col(status)
    return per_status.groupBy(*keys).agg(
        F.avg("_n").alias("avg_inspections_per_year"),
        F.sum("_n").alias("total_inspections_per_year"),
        F.coalesce(F.sum(F.when(s == F.lit(approved), F.col("_n"))), F.lit(0)).cast("long")
        .alias("total_approved_inspections"),
        F.coalesce(F.sum(F.when(s.startswith(not_prefix), F.col("_n"))), F.lit(0)).cast("long")
        .alias("total_not_approved_inspections"),
    )


def top_k_per_group(df: DataFrame, group, order, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank``.

    Meant for already aggregated input, where a group holds one row per distinct
    sub-key rather than raw rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def exact_median(df: DataFrame, keys, value: str, count_name: str = "n",
                 median_name: str = "median", mean_name: str | None = None, weight: str | None = None) -> DataFrame:
    """Exact median of ``value`` per key, with the row count and, if named, the mean.

    ``weight`` names a column that tells how many rows each row stands for.

    Rows are first counted per (key, value); a running total over the sorted
    distinct values then finds the middle rank(s). The sort sees distinct values,
    never the raw rows of a group, so a hot group costs no more than its value range.
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    per_value = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(rows.alias("_c"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = (per_value.withColumn("_cum", F.sum("_c").over(running))
              .withColumn("_n", F.sum("_c").over(whole)))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    v = F.col(value)
    means = [(F.sum(v * F.col("_c")) / F.max("_n")).alias(mean_name)] if mean_name else []
    return ranked.groupBy(*keys).agg(
        F.max("_n").alias(count_name), *means,
        ((F.min(F.when(F.col("_cum") >= lo_rank, v)) + F.min(F.when(F.col("_cum") >= hi_rank, v))) / 2.0)
        .alias(median_name))
