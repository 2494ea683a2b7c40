"""Writers and text sources: reruns neither double nor lose rows."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cinderlake.sources.sinks import append_load, write_by_year, write_delimited, write_table
from cinderlake.sources.text import fields_to_columns, read_delimited, read_yearly


def test_write_table_replaces(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_table(df, f"{scratch}/t")
    write_table(df, f"{scratch}/t")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect())) == [(1, "a"), (2, "b")]


def test_append_load_is_idempotent_per_load(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    append_load(df, f"{scratch}/t", "2024-01")
    append_load(df, f"{scratch}/t", "2024-01")
    append_load(df.limit(1), f"{scratch}/t", "2024-02")
    rows = sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect()))
    assert rows == [(1, "2024-01"), (1, "2024-02"), (2, "2024-01")]


def test_write_by_year_makes_one_folder_per_year(spark, scratch):
    df = spark.createDataFrame([(2011, "a"), (2012, "b"), (2012, "c")], "year int, v string")
    write_by_year(df, f"{scratch}/y")
    assert sorted(d for d in os.listdir(f"{scratch}/y") if d.startswith("year=")) == ["year=2011", "year=2012"]


def test_delimited_round_trip_and_trailing_empty_fields(spark, scratch):
    # Made-up dispatch-like lines: the second has an empty last field, the third a quoted comma.
    path = f"{scratch}/lines.txt"
    with open(path, "w") as f:
        f.write("1,a,b\n2,c,\n3,\"d,e\",f\n")
    df = read_delimited(spark, path, ",")
    sizes = sorted(r.n for r in df.selectExpr("size(fields) AS n").collect())
    assert sizes == [2, 3, 4]
    named = fields_to_columns(df, ["id", "x", "y"], {"id"})
    assert sorted(r.id for r in named.collect()) == [1, 2, 3]
    write_delimited(named.select("id", "x"), f"{scratch}/out", ",", single_file=True)
    parts = [p for p in os.listdir(f"{scratch}/out") if p.startswith("part-")]
    assert len(parts) == 1


def test_read_yearly_tags_years(spark, scratch):
    for year in (2011, 2012):
        with open(f"{scratch}/MeanIncome{year}.txt", "w") as f:
            f.write("GEO_ID\tNAME\n1\tZCTA5 10001\t5\n")
    df = read_yearly(spark, scratch, "MeanIncome", years=[2011, 2012])
    assert sorted({r.year for r in df.collect()}) == [2011, 2012]


def test_dispatch_text_round_trip_cleans_the_same(spark, small_dir, scratch):
    from collections import Counter

    from pyspark.sql import functions as F

    from cinderlake.operators.cleaning import clean_incidents
    from cinderlake.sources.tables import read_table
    from cinderlake.sources.text import read_dispatch_text

    raw = read_table(spark, small_dir, "fire_dispatch")
    as_text = raw.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in raw.columns])
                         .alias("value"))
    as_text.write.text(f"{scratch}/dispatch_text")
    from_text = read_dispatch_text(spark, f"{scratch}/dispatch_text")
    assert Counter(map(tuple, clean_incidents(from_text).collect())) == \
        Counter(map(tuple, clean_incidents(raw).collect()))


def test_register_external_reads_typed_text(spark, scratch):
    from cinderlake.sources.text import register_external

    # Made-up weather lines: tab-separated, the second value missing on one line.
    with open(f"{scratch}/weather.txt", "w") as f:
        f.write("2011-01-01T00:00\t1.5\n2011-01-01T01:00\t\n")
    register_external(spark, "weather_text", f"{scratch}/weather.txt", "capture_time string, temperature double",
                      "\t")
    rows = spark.sql("SELECT capture_time, temperature FROM weather_text ORDER BY capture_time").collect()
    assert [tuple(r) for r in rows] == [("2011-01-01T00:00", 1.5), ("2011-01-01T01:00", None)]


def test_append_managed_replaces_a_repeated_load(spark):
    from cinderlake.sources.sinks import append_managed

    table = "inspection_load_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    df = spark.createDataFrame([("10001", "APPROVAL"), ("10002", "NOT APPROVAL")], "zipcode string, status string")
    append_managed(df, table, "2024-01")
    append_managed(df, table, "2024-01")
    append_managed(df.limit(1), table, "2024-02")
    assert spark.table(table).count() == 3
    spark.sql(f"DROP TABLE {table}")


def test_finalize_geocoded_hydrants(spark):
    from cinderlake.operators.cleaning import finalize_geocoded_hydrants

    # Made-up geocoded lines, including ones with no or two points and a short tail.
    lines = spark.createDataFrame([(v,) for v in [
        "Manhattan\tPOINT (-73.99 40.75) 10001",
        "Staten Island\tPOINT (-74.1 40.6) 10301",
        "Atlantis\tPOINT (-73.9 40.7) 11201",
        "Bronx\tPOINT (-73.9 40.8)",
        "Bronx POINT (1 2) POINT (3 4) 10451",
        "no point here",
    ]], "value string")
    got = [tuple(r) for r in finalize_geocoded_hydrants(lines).collect()]
    assert got == [("MANHATTAN", "10001"), ("RICHMOND / STATEN ISLAND", "10301"), (None, "11201")]


def test_inspection_and_hydrant_text_readers(spark, scratch):
    from cinderlake.operators.cleaning import clean_hydrants, clean_inspections
    from cinderlake.sources.text import read_hydrant_text, read_inspection_text

    # Made-up inspection and hydrant lines, each file with one short line.
    with open(f"{scratch}/insp.txt", "w") as f:
        f.write("1,a,b,c,d,03/15/2018,APPROVAL,e,f,g,h,i,j,k,10001,MN,l,m,n,o\n1,a,b,c,d,03/15/2018,APPROVAL\n")
    with open(f"{scratch}/hyd.txt", "w") as f:
        f.write("POINT (-73.99 40.75),1,a,b,c,d,e,f\nPOINT (-73.99 40.75),1,a\n")
    insp = [tuple(r) for r in clean_inspections(read_inspection_text(spark, f"{scratch}/insp.txt")).collect()]
    assert [(str(r[0]), r[1], r[2], r[3], r[4]) for r in insp] == [("2018-03-15", "APPROVAL", "10001", "MANHATTAN", 2018)]
    hyd = [tuple(r) for r in clean_hydrants(read_hydrant_text(spark, f"{scratch}/hyd.txt")).collect()]
    assert hyd == [("Manhattan", -73.99, 40.75)]


def test_a_failed_write_leaves_the_earlier_table(spark, scratch):
    write_table(spark.createDataFrame([(1,)], "k int"), f"{scratch}/t")
    with pytest.raises(Exception, match="made up"):
        write_table(spark.range(3).select(F.raise_error(F.lit("made up"))), f"{scratch}/t")
    assert [r.k for r in spark.read.parquet(f"{scratch}/t").collect()] == [1]


def test_export_keeps_values_as_they_are(spark, scratch):
    rows = spark.createDataFrame([(" Brooklyn", "", None, 3)], "a string, b string, c string, d int")
    write_delimited(rows, f"{scratch}/x")
    assert [r.value for r in spark.read.text(f"{scratch}/x").collect()] == [" Brooklyn,,,3"]


def test_managed_load_succeeds_after_a_stopped_first_load(spark):
    from cinderlake.sources.sinks import append_managed

    table = f"stopped_load_{uuid.uuid4().hex}"
    rows = spark.range(2).withColumn("v", F.lit("x"))
    with pytest.raises(Exception, match="made up"):
        append_managed(rows.withColumn("v", F.raise_error(F.lit("made up")).cast("string")), table, "first")
    append_managed(rows, table, "first")
    assert spark.table(table).count() == 2
    spark.sql(f"DROP TABLE {table}")
