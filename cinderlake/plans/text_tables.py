"""The fire incident and weather tables, and a defect profile, straight from raw text lines.

``source_lines`` has one row per line: file_name and line. Files named 'dispatch...' hold
comma-separated incidents, files named 'weather...' tab-separated readings; others are left out.
Double quotes are plain characters and empty fields at a line's end are dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.datetime import parse_iso_minute, parse_us_timestamp
from cinderlake.operators.aggregate import count_by
from cinderlake.operators.census import combine_census, combine_decennial, describe_lines
from cinderlake.operators.cleaning import clean_incidents, clean_weather, is_fire_record, weather_complete, weather_time_ok
from cinderlake.operators.profiling import WRONG_SCHEMA
from cinderlake.session import work_dir
from cinderlake.sources.parts import PartedTable
from cinderlake.sources.sinks import write_table
from cinderlake.sources.tables import FIRE_DISPATCH_COLUMNS, FIRE_DISPATCH_INT_COLUMNS, WEATHER_MEASURES, read_table
from cinderlake.sources.text import split_fields

OUTCOMES = ("wrong_width", "headers", "rejected", "kept")


def typed_lines(lines: DataFrame, prefix: str, sep: str, types: dict[str, str], header: str) -> DataFrame:
    """file_name, line, the named fields, and whether the line has the right width and is a header.

    An empty field, or one that is no number in a number column, is NULL.
    """
    split = lines.filter(F.col("file_name").startswith(prefix)).select(
        "file_name", "line", split_fields(F.col("line"), sep).alias("_fields"))
    fields = [F.nullif(F.get("_fields", i), F.lit("")).try_cast(kind).alias(name) for i, (name, kind) in enumerate(types.items())]
    return split.select("file_name", "line", *fields, (F.size("_fields") == len(types)).alias("_wide"),
                        (F.get("_fields", 0) == header).alias("_header"))


def dispatch_lines(lines: DataFrame) -> DataFrame:
    kinds = {name: "int" if name in FIRE_DISPATCH_INT_COLUMNS else "string" for name in FIRE_DISPATCH_COLUMNS}
    return typed_lines(lines, "dispatch", ",", kinds | {"starfire_incident_id": "bigint"}, "STARFIRE_INCIDENT_ID")


def weather_lines(lines: DataFrame) -> DataFrame:
    return typed_lines(lines, "weather", "\t", {"capture_time": "string"} | dict.fromkeys(WEATHER_MEASURES, "double"), "time")


def outcome_of(keep: Column) -> Column:
    return (F.when(~F.col("_wide"), "wrong_width").when(F.col("_header"), "headers").when(keep, "kept").otherwise("rejected")).alias("outcome")


def build_from_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the tables fire_incident, weather and wrong_width (unread lines, unchanged) under ``out_dir``.

    Each takes the place of earlier output only when it is complete. Returns, per file, what became
    of its lines and the first and last time among the kept ones; this is stored as line_report.

    The raw lines are read once for each kind of file. One pass types them and deals them to a
    folder for each outcome; the tables and the report are made from these.
    """
    spark, dealt = lines.sparkSession, f"{out_dir}/dealt-{uuid.uuid4().hex}"
    incidents, readings = dispatch_lines(lines), weather_lines(lines)
    fire = is_fire_record(incidents.select(*FIRE_DISPATCH_COLUMNS))
    parts = {}
    for kind, part, keep, time in (("incidents", incidents, fire, parse_us_timestamp(F.col("incident_datetime"))),
                                   ("readings", readings, weather_time_ok() & weather_complete(), parse_iso_minute(F.col("capture_time")))):
        typed = part.select("*", time.alias("_time"), outcome_of(keep))
        typed.write.partitionBy("outcome").parquet(f"{dealt}/{kind}")
        parts[kind] = spark.read.schema(typed.schema).parquet(f"{dealt}/{kind}")
    kept = {kind: part.filter("outcome = 'kept'") for kind, part in parts.items()}
    write_table(clean_incidents(kept["incidents"].select(*FIRE_DISPATCH_COLUMNS)), f"{out_dir}/fire_incident")
    write_table(clean_weather(kept["readings"]), f"{out_dir}/weather")
    unread = [part.filter("outcome = 'wrong_width'").select("file_name", "line") for part in parts.values()]
    write_table(unread[0].union(unread[1]), f"{out_dir}/wrong_width")

    kept_time = F.when(F.col("outcome") == "kept", F.col("_time"))
    seen = [part.select("file_name", "outcome", "_time") for part in parts.values()]
    write_table(seen[0].union(seen[1]).groupBy("file_name").agg(
        F.count("*").alias("lines"), *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES],
        F.min(kept_time).alias("first_time"), F.max(kept_time).alias("last_time")), f"{out_dir}/line_report")
    made_here = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dealt)
    made_here.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made_here, True)
    return spark.read.parquet(f"{out_dir}/line_report")


def build_tables_from_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the tables from the source_lines table, by default in a new folder of the shared work folder."""
    return build_from_lines(read_table(spark, data_dir, "source_lines"), out_dir or f"{work_dir(spark)}/tables-{uuid.uuid4().hex}")


def dispatch_defects(lines: DataFrame) -> DataFrame:
    """Incident lines per first defect: a wrong number of fields, else the first empty field's name."""
    split = lines.filter(F.col("file_name").startswith("dispatch")).select(split_fields(F.col("line"), ",").alias("_fields"))
    names = F.array(*[F.lit(name.upper()) for name in FIRE_DISPATCH_COLUMNS])
    empty = F.array_position("_fields", "").cast("int")
    defect = F.when(F.size("_fields") != len(FIRE_DISPATCH_COLUMNS), F.lit(WRONG_SCHEMA)).when(empty > 0, F.get(names, empty - 1))
    return count_by(split.select(defect.alias("defect")).filter("defect IS NOT NULL"), ["defect"], "line_count")


def profile_dispatch_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects of the raw incident lines, to show how complete the text files are."""
    return dispatch_defects(read_table(spark, data_dir, "source_lines"))


#: Columns of the fire_incident table whose values are followed, and the fields they come from.
FOLLOWED = {"borough": "incident_borough", "incident_class_group": "incident_classification_group",
            "incident_class": "incident_classification", "alarm_src": "alarm_source_description_tx"}


def count_values(lines: DataFrame, counts: PartedTable) -> None:
    """Store how often each followed value occurs in each incident file of ``lines``.

    A file that was counted before is replaced; the counts of all other files stay as they are.
    """
    rows = dispatch_lines(lines)
    keep = F.col("_wide") & ~F.col("_header") & is_fire_record(rows.select(*FIRE_DISPATCH_COLUMNS))
    values = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(field).alias("value")) for name, field in FOLLOWED.items()])
    # One row without a value for each file, so that a file without kept lines replaces its counts too.
    found = rows.select("file_name", F.explode_outer(F.when(keep, values)).alias("cell"))
    counts.replace(found.groupBy("file_name", "cell.column_name", "cell.value").agg(F.count("*").alias("line_count")), "file_name", others_stay=True)


def followed_values(counts: PartedTable) -> DataFrame:
    """Per value: its lines, and the number, first and last of the files it occurs in."""
    return counts.read().where("column_name IS NOT NULL").groupBy("column_name", "value").agg(
        F.sum("line_count").alias("line_count"), F.count("*").alias("files"), F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"))


def track_incident_values(spark: SparkSession, data_dir: str, counts: str | None = None) -> DataFrame:
    """Boroughs, classes and alarm sources by incident file, to notice new categories and spellings.

    ``counts`` names the table of counts to add to, by default a new one in the shared work folder.
    """
    table = PartedTable(spark, counts or f"{work_dir(spark)}/value-counts-{uuid.uuid4().hex}")
    count_values(read_table(spark, data_dir, "source_lines"), table)
    return followed_values(table)


def unreadable_cells(lines: DataFrame) -> DataFrame:
    """Per incident file and typed column: cells that are filled, those that would become NULL, and one of them."""
    split = lines.filter(F.col("file_name").startswith("dispatch")).select("file_name", split_fields(F.col("line"), ",").alias("_fields"))
    rows = split.filter((F.size("_fields") == len(FIRE_DISPATCH_COLUMNS)) & (F.get("_fields", F.lit(0)) != "STARFIRE_INCIDENT_ID"))
    kinds = {name: "int" for name in (*FIRE_DISPATCH_INT_COLUMNS, "zipcode")} | {"starfire_incident_id": "bigint"}
    cells = []
    for i, name in enumerate(FIRE_DISPATCH_COLUMNS):
        text = F.get("_fields", F.lit(i))
        if name in kinds:
            readable = text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast(kinds[name]).isNotNull()
        elif name.endswith("_datetime"):
            readable = parse_us_timestamp(text).isNotNull()
        else:
            continue
        cells.append(F.struct(F.lit(name).alias("column_name"), text.alias("text"), ((text != "") & ~readable).alias("bad")))
    # Counted per unreadable text first: only these few rows are sorted to find the smallest text, not every cell.
    texts = rows.select("file_name", F.inline(F.array(*cells))).groupBy("file_name", "column_name", F.when(F.col("bad"), F.col("text")).alias("example")).agg(
        F.count_if(F.col("text") != "").alias("filled"), F.count_if("bad").alias("unreadable"))
    return texts.groupBy("file_name", "column_name").agg(
        F.sum("filled").alias("filled"), F.sum("unreadable").alias("unreadable"), F.min("example").alias("example"))


def profile_unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and times of the incident files that can't be read and would silently become NULL."""
    return unreadable_cells(read_table(spark, data_dir, "source_lines"))


def build_census_tables(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the census and decennial tables from numbered lines of census text files.

    Only the years that the files cover are replaced, each in one step, so give all files of a year
    together. Returns per file what became of its lines.
    """
    files = lines.select("file_name", "line_no", F.split("line", "\t").alias("fields"))
    spark = lines.sparkSession
    PartedTable(spark, f"{out_dir}/census").replace(combine_census(files), "year", others_stay=True)
    PartedTable(spark, f"{out_dir}/decennial").replace(combine_decennial(files), others_stay=True)
    return describe_lines(files)
