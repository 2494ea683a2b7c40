"""Clean the raw data once into stored tables that the reports read, and keep the fires up to date.

Give the folder of the stored tables to any report in place of the raw data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.plans.catalog import FireData
from cinderlake.plans.fires import latest_versions
from cinderlake.session import work_dir
from cinderlake.sources.parts import PartedTable

#: Incidents are stored in so many ranges of hashed ids, and a merge rewrites only those it changes.
ID_BUCKETS = 64


def store_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, PartedTable]:
    """Write the six cleaned tables under ``out_dir``, each taking the place of the earlier one in one step."""
    data = FireData(spark, data_dir)
    fire_year = F.coalesce(F.year("incident_datetime"), F.lit(0))  # 0: the time can't be read
    rows = {"fire_incident": (data.fires, "incident_year", fire_year), "weather": (data.weather, None, None),
            "census": (data.census, "year", None), "decennial": (data.decennial, None, None),
            "hydrants": (data.hydrants.select("borough", "zipcode"), None, None), "inspection": (data.inspections, "year", None)}
    tables = {name: PartedTable(spark, f"{out_dir.rstrip('/')}/{name}") for name in rows}
    for name, (table, by, value) in rows.items():
        tables[name].replace(table, by, value)
    return tables


def describe_tables(tables: dict[str, PartedTable]) -> DataFrame:
    """Rows, distinct ZIPs, and first and last year of each table; NULL where it has no such column."""
    years = {"fire_incident": F.year("incident_datetime"), "weather": F.year("capture_time"), "census": F.col("year"), "inspection": F.col("year")}
    found = None
    for name, table in tables.items():
        rows = table.read()
        year = years.get(name, F.lit(None)).cast("int")
        zipcodes = F.count_distinct("zipcode") if "zipcode" in rows.columns else F.lit(None).cast("long")
        facts = rows.agg(F.count("*").alias("row_count"), zipcodes.alias("zipcodes"), F.min(year).alias("first_year"), F.max(year).alias("last_year"))
        facts = facts.select(F.lit(name).alias("table_name"), "*")
        found = facts if found is None else found.union(facts)
    return found


def load_fire_safety_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store all cleaned tables, by default in a new folder of the shared work folder, and list what each holds."""
    return describe_tables(store_tables(spark, data_dir, out_dir or f"{work_dir(spark)}/tables-{uuid.uuid4().hex}"))


def merge_versions(table: PartedTable, versions: DataFrame) -> set[int]:
    """Merge versions of incidents into a stored table that holds each incident in its latest one.

    Returns the id buckets that changed; the files of all others stay as they are. Repeated and older
    versions change nothing, so a merge that stopped can simply run again.
    """
    work_dir(versions.sparkSession)
    bucket = F.pmod(F.xxhash64("starfire_incident_id"), F.lit(ID_BUCKETS)).cast("int")
    new = latest_versions(versions).withColumn("bucket", bucket).checkpoint()
    touched = {row.bucket for row in new.select("bucket").distinct().collect()}
    if not table.exists():
        table.replace(new.drop("bucket"), "bucket", bucket)
        return touched
    old = table.read(F.col("bucket").isin(touched))
    version = F.struct("incident_close_time", F.struct(*[name for name in old.columns if name != "starfire_incident_id"]))
    later = new.select("starfire_incident_id", "bucket", version.alias("new")).join(
        old.select("starfire_incident_id", version.alias("old")), "starfire_incident_id", "left").where("old IS NULL OR new > old")
    changed = {row.bucket for row in later.select("bucket").distinct().collect()}
    if changed:
        both = table.read(F.col("bucket").isin(changed)).unionByName(new.where(F.col("bucket").isin(changed)).drop("bucket"))
        table.replace(latest_versions(both), "bucket", bucket, others_stay=True)
    return changed


def fire_totals(latest: DataFrame) -> DataFrame:
    """Fires and engine seconds per borough and year, over incidents in their latest versions."""
    busy = F.timestamp_diff("SECOND", "incident_datetime", "incident_close_time")
    return latest.where("incident_datetime IS NOT NULL").groupBy("borough", F.year("incident_datetime").alias("year")).agg(
        F.count("*").alias("fires"), F.sum(F.coalesce(F.greatest(busy, F.lit(0)) * F.col("engines_assigned"), F.lit(0))).alias("engine_seconds"))
