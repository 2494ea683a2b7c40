"""Streaming jobs end where the batch jobs do, also when stopped and restarted."""

from collections import Counter

from pyspark.sql import functions as F

from cinderlake.operators.cleaning import clean_incidents, clean_inspections
from cinderlake.sources.tables import read_table
from cinderlake.streaming import jobs


def _arrivals(df, parts=3):
    """Split ``df`` into ``parts`` disjoint pieces, arriving one after another."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    return [tagged.filter(F.col("_part") == i).drop("_part") for i in range(parts)]


def test_clean_incidents_stream_survives_a_restart(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "fire_dispatch")
    first, *rest = _arrivals(raw)
    source, table, checkpoint = f"{scratch}/source", f"{scratch}/fire_incident", f"{scratch}/checkpoint"
    first.write.parquet(source)
    jobs.start_clean_incidents(spark, source, table, checkpoint).awaitTermination()
    partial = spark.read.parquet(table).count()
    for piece in rest:
        piece.write.mode("append").parquet(source)
    jobs.start_clean_incidents(spark, source, table, checkpoint).awaitTermination()
    jobs.start_clean_incidents(spark, source, table, checkpoint).awaitTermination()
    batch = Counter(map(tuple, clean_incidents(raw).collect()))
    streamed = Counter(map(tuple, spark.read.parquet(table).collect()))
    assert 0 < partial < sum(batch.values())
    assert streamed == batch


def test_running_counts_survive_a_restart(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "fire_dispatch")
    first, *rest = _arrivals(raw)
    source, out, checkpoint = f"{scratch}/source", f"{scratch}/updates", f"{scratch}/checkpoint"
    first.write.parquet(source)

    def run():
        counts = jobs.fires_by_borough_hour_counts(jobs.read_stream(spark, source))
        jobs.start_running_counts(counts, out, checkpoint).awaitTermination()

    run()
    for piece in rest:
        piece.write.mode("append").parquet(source)
    run()
    run()
    got = {(r.borough, r.hour): r.fire_count
           for r in jobs.read_running_counts(spark, out, ["borough", "hour"], "fire_count").collect()}
    fires = clean_incidents(raw).filter(F.col("incident_rounded_datetime").isNotNull())
    want = {(r[0], r[1]): r[2] for r in fires.groupBy("borough", "incident_rounded_datetime").count().collect()}
    assert got == want


def test_inspection_counts_stream_equals_batch(spark, small_dir):
    got = {tuple(r[:3]): r[3] for r in jobs.stream_inspection_status_counts(spark, small_dir).collect()}
    clean = clean_inspections(read_table(spark, small_dir, "inspection_raw"))
    want = {tuple(r[:3]): r[3] for r in clean.groupBy("borough", "year", "status").count().collect()}
    assert got == want


def test_a_second_call_on_the_same_run_folder_adds_nothing(spark, small_dir, scratch):
    first = jobs.stream_clean_incidents(spark, f"file://{small_dir}", f"{scratch}/run").count()
    assert first > 0
    assert jobs.stream_clean_incidents(spark, f"file://{small_dir}", f"{scratch}/run").count() == first
