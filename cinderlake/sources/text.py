"""Delimited-text sources: positional field arrays from raw text files.

Source files have no quoting: a separator inside a value shifts every later field,
and trailing empty fields vanish, exactly as a plain string split treats them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def split_fields(line: Column, sep: str) -> Column:
    """Split a line on a literal separator, dropping trailing empty fields."""
    quoted = re.escape(sep)
    return F.split(F.regexp_replace(line, f"({quoted})+$", ""), quoted)


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read text lines into ``fields array<string>`` with the source file name.

    ``path`` may be a file, a folder or a glob; large files are split across tasks.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        split_fields(F.col("value"), sep).alias("fields"))


def read_source_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` as (file_name, line), lines of the wrong width included."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no and line of the text files at ``path``, in which line breaks are \\n.

    Large files are read in blocks by many tasks, so each block's lines are counted first, and a
    line's number is its place in its block after all lines of the blocks before.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block").agg(F.count("*").alias("n"), F.min("place").alias("first")).select(
        "file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(blocks, ["file_name", "block"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_yearly(spark: SparkSession, folder: str, prefix: str, years=range(2011, 2021),
                sep: str = "\t") -> DataFrame:
    """Read ``<prefix><year>.txt`` files of a folder as one scan, tagged with ``year``.

    A missing year file is an error, so a gap in the panel cannot pass unnoticed.
    """
    paths = [f"{folder.rstrip('/')}/{prefix}{y}.txt" for y in years]
    df = read_delimited(spark, paths, sep) if len(paths) > 1 else read_delimited(spark, paths[0], sep)
    pattern = re.escape(prefix) + r"([0-9]{4})\.txt$"
    return df.withColumn("year", F.regexp_extract("file_name", pattern, 1).cast("int"))


def fields_to_columns(df: DataFrame, names, int_columns=frozenset()) -> DataFrame:
    """Name positional fields; integer columns are read with a NULL for bad numbers.

    Rows keep their field count in ``field_count`` so callers can reject rows of the
    wrong width, as the source format requires.
    """
    cols = [F.size("fields").alias("field_count")]
    for i, name in enumerate(names):
        value = F.get(F.col("fields"), i)
        if name in int_columns:
            value = value.try_cast("long" if name.endswith("_id") else "int")
        cols.append(value.alias(name))
    return df.select(*cols)


def register_external(spark: SparkSession, name: str, path: str, schema: str, sep: str) -> DataFrame:
    """Expose delimited files in place as a typed temporary view named ``name``."""
    df = (spark.read.option("sep", sep).option("quote", "\u0000").option("mode", "PERMISSIVE")
          .schema(schema).csv(path))
    df.createOrReplaceTempView(name)
    return df


def read_dispatch_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read raw dispatch text into the dispatch table layout.

    Only lines with exactly 29 fields are kept: a separator inside a value or an
    empty last field changes the count, and such lines cannot be read reliably.
    Empty fields become NULL in the integer columns and stay empty text otherwise.
    """
    from cinderlake.sources.tables import FIRE_DISPATCH_COLUMNS, FIRE_DISPATCH_INT_COLUMNS

    named = fields_to_columns(read_delimited(spark, path, sep), FIRE_DISPATCH_COLUMNS,
                              FIRE_DISPATCH_INT_COLUMNS | {"starfire_incident_id"})
    typed = named.filter(F.col("field_count") == len(FIRE_DISPATCH_COLUMNS)).drop("field_count")
    return typed.withColumn("starfire_incident_id", F.col("starfire_incident_id").cast("long"))


def _read_at_least(spark: SparkSession, path: str, names, min_fields: int, sep: str) -> DataFrame:
    named = fields_to_columns(read_delimited(spark, path, sep), names)
    return named.filter(F.col("field_count") >= min_fields).drop("field_count")


def read_inspection_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read raw inspection text (20 fields per line) into the inspection table layout.

    Lines with fewer fields are dropped; extra fields beyond the 20 are ignored.
    """
    from cinderlake.sources.tables import INSPECTION_COLUMNS

    return _read_at_least(spark, path, INSPECTION_COLUMNS, len(INSPECTION_COLUMNS), sep)


def read_hydrant_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read raw hydrant text (8 or more fields per line) into the hydrant table layout."""
    from cinderlake.sources.tables import HYDRANT_COLUMNS

    return _read_at_least(spark, path, HYDRANT_COLUMNS, len(HYDRANT_COLUMNS), sep)
