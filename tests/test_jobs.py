"""The table-building job: a rerun leaves the same tables."""

import os
from collections import Counter

from cinderlake.jobs import build_tables
from cinderlake.plans.catalog import FireData
from cinderlake.plans.text_tables import build_from_lines, dispatch_defects
from cinderlake.sources.tables import FIRE_DISPATCH_COLUMNS
from cinderlake.sources.text import read_source_lines


def _rows(spark, path):
    return Counter(map(tuple, spark.read.parquet(path).collect()))


def test_rerun_leaves_the_same_tables(spark, small_dir, scratch):
    first = build_tables(spark, small_dir, scratch, export_csv=True, single_file=True)
    before = {name: _rows(spark, first[name]) for name in ("fire_incident", "inspection", "census")}
    again = build_tables(spark, small_dir, scratch, export_csv=True, single_file=True)
    assert {name: _rows(spark, again[name]) for name in before} == before
    data = FireData(spark, small_dir)
    assert sum(before["fire_incident"].values()) == data.fires.count()
    assert sum(before["inspection"].values()) == data.inspections.count()
    years = sorted(d for d in os.listdir(first["mean_income"]) if d.startswith("year="))
    assert years == [f"year={y}" for y in range(2011, 2021)]
    csv_parts = [p for p in os.listdir(first["fire_incident_csv"]) if p.startswith("part-")]
    assert len(csv_parts) == 1
    with open(os.path.join(first["fire_incident_csv"], csv_parts[0])) as f:
        assert sum(1 for _ in f) == data.fires.count()


def test_text_lines_are_kept_counted_and_profiled(spark, scratch):
    # Made-up lines: one complete fire, a header, a short line, an extra comma, and an empty ZIP.
    values = {"starfire_incident_id": "1", "incident_datetime": "3/5/2019 1:2:3 PM", "incident_close_datetime": "03/05/2019 02:00:00 PM",
              "incident_borough": " BRONX", "zipcode": "10451", "incident_classification_group": "Structural Fires"}
    fire = [values.get(name, "7") for name in FIRE_DISPATCH_COLUMNS]
    lines = [",".join(fire), ",".join(FIRE_DISPATCH_COLUMNS).upper(), "1,2", ",".join(fire) + ",x",
             ",".join("" if v == "10451" else v for v in fire)]
    os.mkdir(f"{scratch}/text")
    with open(f"{scratch}/text/dispatch2019.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    source = read_source_lines(spark, f"{scratch}/text")
    for _ in range(2):
        report = build_from_lines(source, f"{scratch}/out").collect()
        assert [tuple(r)[:6] for r in report] == [("dispatch2019.csv", 5, 2, 1, 1, 1)]
        assert str(report[0].first_time) == "2019-03-05 13:02:03"
        stored = spark.read.parquet(f"{scratch}/out/fire_incident").collect()
        assert [(r.borough, r.zipcode) for r in stored] == [(" BRONX", "10451")]
        assert sorted(r.line for r in spark.read.parquet(f"{scratch}/out/wrong_width").collect()) == sorted([lines[2], lines[3]])
    assert {tuple(r) for r in dispatch_defects(source).collect()} == {("Rows with incorrect schema", 2), ("ZIPCODE", 1)}
