"""Readers of raw text: line numbers across blocks, values followed by file, and unreadable cells."""

import os

from pyspark.sql import functions as F

from cinderlake.functions.census import share_cell, share_to_count
from cinderlake.operators.census import describe_lines
from cinderlake.plans.text_tables import count_values, followed_values, unreadable_cells
from cinderlake.sources.parts import PartedTable
from cinderlake.sources.tables import FIRE_DISPATCH_COLUMNS
from cinderlake.sources.text import read_numbered_lines


def incident(**values):
    """A made-up incident line: a complete fire, but for the given fields."""
    fire = {"incident_datetime": "3/5/2019 1:2:3 PM", "incident_borough": "BRONX", "incident_classification_group": "Structural Fires"} | values
    return ",".join(fire.get(name, "7") for name in FIRE_DISPATCH_COLUMNS)


def test_lines_are_numbered_across_blocks(spark, scratch):
    os.mkdir(f"{scratch}/text")
    texts = {"a.txt": [f"line {i} " + "x" * (i % 50) for i in range(3000)], "b.txt": ["", "only\r", ""]}
    for name, lines in texts.items():
        with open(f"{scratch}/text/{name}", "w", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7000")
    try:
        found = read_numbered_lines(spark, f"{scratch}/text")
        assert found.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, found.collect())) == sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines))
    finally:
        spark.conf.set(setting, before)


def test_a_file_delivered_again_replaces_its_counts(spark, scratch):
    counts = PartedTable(spark, f"{scratch}/counts")
    schema = "file_name string, line string"
    first = [("dispatch2011.csv", incident()), ("dispatch2011.csv", incident(incident_borough="Bronx")), ("dispatch2012.csv", incident()), ("dispatch2012.csv", "short")]
    count_values(spark.createDataFrame(first, schema), counts)
    boroughs = lambda: sorted(tuple(r)[1:] for r in followed_values(counts).where("column_name = 'borough'").collect())
    assert boroughs() == [("BRONX", 2, 2, "dispatch2011.csv", "dispatch2012.csv"), ("Bronx", 1, 1, "dispatch2011.csv", "dispatch2011.csv")]
    kept = counts.parts()["file_name=dispatch2012.csv"]
    count_values(spark.createDataFrame([("dispatch2011.csv", "short")], schema), counts)
    assert boroughs() == [("BRONX", 1, 1, "dispatch2012.csv", "dispatch2012.csv")]
    assert counts.parts()["file_name=dispatch2012.csv"] == kept


def test_unreadable_cells_are_counted(spark):
    lines = [incident(), incident(zipcode="1000A", alarm_box_number="99999999999"), incident(zipcode="", incident_datetime="garbage"),
             incident(zipcode="+10", alarm_box_number=" 5"), incident() + ",x", ",".join(FIRE_DISPATCH_COLUMNS).upper()]
    found = unreadable_cells(spark.createDataFrame([("dispatch2011.csv", line) for line in lines] + [("weather.txt", incident())], "file_name string, line string"))
    facts = {r.column_name: tuple(r)[2:] for r in found.collect()}
    assert len(facts) == 19 and found.count() == 19
    assert facts["zipcode"] == (3, 1, "1000A") and facts["alarm_box_number"] == (4, 2, " 5")
    assert facts["incident_datetime"] == (4, 1, "garbage") and facts["starfire_incident_id"] == (4, 0, None)


def test_census_lines_count_by_their_first_fault(spark):
    wide = ["x", "ZCTA5 10001"] + ["1"] * 108
    rows = [("MeanIncome2011.txt", i, f) for i, f in enumerate([["GEO_ID"], wide, wide[:60], ["x", "ZCTA5"] + wide, wide])]
    rows += [("MeanIncome2017.txt", 0, wide), ("MeanIncome2010.txt", 0, wide), ("Housing2020.txt", 0, [""])]
    found = describe_lines(spark.createDataFrame(rows, "file_name string, line_no long, fields array<string>"))
    assert sorted(map(tuple, found.collect())) == [
        ("Housing2020.txt", 1, 0, 1, 0, 0, 0, 0), ("MeanIncome2011.txt", 5, 1, 1, 1, 2, 1, 2), ("MeanIncome2017.txt", 1, 0, 1, 0, 0, 0, 0)]


def test_shares_keep_all_digits(spark):
    cells = [("49.9999999", 2, 0), ("50", 2, 1), ("49." + "9" * 40, 2, 0), ("33.3", 2147483647, 715112054), ("x", 5, None)]
    df = spark.createDataFrame(cells, "text string, base int, expected long")
    assert df.where(~share_to_count(share_cell(F.col("text")), F.col("base")).eqNullSafe(F.col("expected"))).count() == 0


def test_cells_are_counted_before_any_sort(spark):
    counted = unreadable_cells(spark.createDataFrame([("dispatch2011.csv", incident())], "file_name string, line string"))
    steps = [line.strip(" +-:").split("(")[0] for line in counted._jdf.queryExecution().sparkPlan().toString().splitlines()]
    assert [step for step in steps if "Aggregate" in step][-1] == "HashAggregate"
