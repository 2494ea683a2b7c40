"""Table writers.

Every writer is safe to rerun: a replace-style write leaves the same table however
often it runs, and an append keyed by a load id replaces that load instead of
adding it twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write ``df`` as the whole table at ``path``, taking the place of earlier output.

    Rows go to a new folder beside ``path``, which takes its name only once the write has
    succeeded; a stopped run leaves the earlier table as it was. The earlier table is kept as
    ``<path>-replaced-<id>`` for its owner to delete, so ``df`` may read from ``path`` itself.
    """
    run = uuid.uuid4().hex
    new = f"{path.rstrip('/')}-new-{run}"
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(new)
    _take_place(df.sparkSession, new, path.rstrip("/"), f"{path.rstrip('/')}-replaced-{run}")


def _take_place(spark: SparkSession, new: str, path: str, replaced: str) -> None:
    """Rename folder ``new`` to ``path`` and what was there to ``replaced``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(target) and not store.rename(target, hadoop.Path(replaced)):
        raise OSError(f"cannot move {path} aside")
    if not store.rename(hadoop.Path(new), target):
        raise OSError(f"cannot move {new} to {path}")


def write_by_year(df: DataFrame, path: str, year_col: str = "year") -> None:
    """Write one output folder per year (``year=2011/`` ...), replacing earlier output."""
    write_table(df, path, partition_by=year_col)


def write_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Export headerless delimited text with every value as it is; NULL becomes an empty field.

    Timestamps are written as 'yyyy-MM-dd HH:mm:ss'. ``single_file`` merges the output into one
    file; it funnels all rows through one task, so it is meant for small results only.
    """
    fields = [F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")) for name in df.columns]
    lines = df.select(F.concat_ws(sep, *fields).alias("value"))
    write_table(lines.coalesce(1) if single_file else lines, path, "text")


def append_load(df: DataFrame, path: str, load_id: str) -> None:
    """Append ``df`` to a table as load ``load_id``; rerunning a load replaces it.

    The table is partitioned by ``load_id`` and written with dynamic partition
    overwrite, so only that load's folder is swapped and other loads are untouched.
    """
    (df.withColumn("load_id", F.lit(load_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(path))


def append_managed(df: DataFrame, table: str, load_id: str) -> None:
    """Append ``df`` to the managed table ``table`` as load ``load_id``, idempotently.

    A missing table is created empty first, so a load that stopped can simply run again.
    """
    spark = df.sparkSession
    tagged = df.withColumn("load_id", F.lit(load_id))
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], tagged.schema).write.partitionBy("load_id").format("parquet").saveAsTable(table)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        tagged.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
