"""Structured Streaming jobs over the dispatch and inspection feeds.

* ``start_clean_incidents`` appends cleaned fire records to a Parquet table through
  Spark's file sink, which logs each committed batch, so a restart from the
  checkpoint neither loses nor repeats rows.
* ``start_running_counts`` keeps running counts in Spark's state store and writes
  each micro-batch's changed groups to its own ``batch_id=N`` folder, replacing that
  folder if the batch is replayed after a failure. ``read_running_counts`` merges
  the folders into the current totals.

No watermark is set: late records of any age still count toward their group, so
state holds one row per group (borough x hour, or borough x year x status), which
grows with the time span covered, not with the number of records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinderlake.operators.cleaning import clean_incidents, clean_inspections
from cinderlake.plans.stored import fire_totals, merge_versions
from cinderlake.session import work_dir
from cinderlake.sources.parts import PartedTable
from cinderlake.sources.tables import table_path


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of folder ``source``, oldest first.

    A table stored as a single file is streamed from its folder with a file name filter, since
    a file stream source watches folders. Any path or URI that Spark can read will do.
    """
    table = spark.read.parquet(source)
    reader = spark.readStream.schema(table.schema)
    folder, _, name = source.rstrip("/").rpartition("/")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(file.endswith(f"/{name}") for file in table.inputFiles()[:1]):
        reader = reader.option("pathGlobFilter", name)
        source = folder
    return reader.parquet(source)


def _trigger(writer, available_now: bool, once: bool):
    if once:
        return writer.trigger(once=True)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def start_clean_incidents(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          once: bool = False) -> StreamingQuery:
    """Clean dispatch records as they arrive and append them to the fire_incident table."""
    cleaned = clean_incidents(read_stream(spark, source, max_files_per_trigger))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, once).start()


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def start_running_counts(counts: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                         once: bool = False) -> StreamingQuery:
    """Run a streaming aggregation in update mode, writing changed groups per batch."""
    writer = (counts.writeStream.outputMode("update").foreachBatch(_write_batch(out))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, once).start()


def read_running_counts(spark: SparkSession, out: str, keys, count: str) -> DataFrame:
    """Current totals from the per-batch update folders.

    A group's running count only grows, so its latest value is its largest.
    """
    updates = spark.read.parquet(out)
    return updates.groupBy(*keys).agg(F.max(count).alias(count))


def fires_by_borough_hour_counts(dispatch_stream: DataFrame) -> DataFrame:
    """Running fire counts per (borough, rounded hour) of a dispatch stream."""
    fires = clean_incidents(dispatch_stream).filter(F.col("incident_rounded_datetime").isNotNull())
    return fires.groupBy("borough", F.col("incident_rounded_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("fire_count"))


def inspection_status_counts(inspection_stream: DataFrame) -> DataFrame:
    """Running inspection counts per (borough, year, status) of an inspection stream."""
    return clean_inspections(inspection_stream).groupBy("borough", "year", "status").agg(
        F.count(F.lit(1)).alias("inspection_count"))


def start_corrected_incidents(spark: SparkSession, source: str, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge dispatch records as they arrive into a stored table of incidents in their latest versions.

    The table is the state: a batch that runs again after a stop finds its versions there and changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_versions(PartedTable(batch.sparkSession, table), clean_incidents(batch, keep_id=True))

    writer = read_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now=True, once=False).start()


def _run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's table and progress. Naming the same folder again resumes that run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stream_clean_incidents(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Stream the whole dispatch table through the cleaner into a fresh fire_incident
    table and return that table."""
    run = run or _run_folder(spark, "stream-clean-incidents")
    query = start_clean_incidents(spark, table_path(data_dir, "fire_dispatch"), f"{run}/fire_incident",
                                  f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/fire_incident")


def stream_fires_by_borough_hour(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Stream the whole dispatch table and return the running fire counts per borough and hour."""
    run = run or _run_folder(spark, "stream-fires-by-borough-hour")
    counts = fires_by_borough_hour_counts(read_stream(spark, table_path(data_dir, "fire_dispatch")))
    start_running_counts(counts, f"{run}/updates", f"{run}/checkpoint").awaitTermination()
    return read_running_counts(spark, f"{run}/updates", ["borough", "hour"], "fire_count")


def stream_inspection_status_counts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Stream the whole inspection table and return running counts per borough, year and status."""
    run = run or _run_folder(spark, "stream-inspection-status-counts")
    counts = inspection_status_counts(read_stream(spark, table_path(data_dir, "inspection_raw")))
    start_running_counts(counts, f"{run}/updates", f"{run}/checkpoint").awaitTermination()
    return read_running_counts(spark, f"{run}/updates", ["borough", "year", "status"], "inspection_count")


def stream_corrected_fire_totals(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Stream the whole dispatch table and return fires and engine time per borough and year, corrections applied."""
    run = run or _run_folder(spark, "stream-corrected-fire-totals")
    start_corrected_incidents(spark, table_path(data_dir, "fire_dispatch"), f"{run}/incidents", f"{run}/checkpoint").awaitTermination()
    return fire_totals(PartedTable(spark, f"{run}/incidents").read())


# DuckDB statements of the final results over the cleaned tables (see plans.catalog.standalone_sql):
# a stream over the whole table must end where the batch job does.
STREAM_CLEAN_INCIDENTS_SQL = "SELECT * FROM fire_incident"
STREAM_FIRES_BY_BOROUGH_HOUR_SQL = """
SELECT borough, incident_rounded_datetime AS hour, count(*) AS fire_count FROM fire_incident
WHERE incident_rounded_datetime IS NOT NULL GROUP BY ALL"""
STREAM_INSPECTION_STATUS_COUNTS_SQL = """
SELECT borough, year, status, count(*) AS inspection_count FROM inspection GROUP BY ALL"""
