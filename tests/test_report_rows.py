"""Reports over a few hand-made raw rows, against results worked out by hand."""

from collections import Counter

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cinderlake.plans import census, fires, hydrants, inspections, overview, profiles
from cinderlake.operators.cleaning import clean_incidents
from cinderlake.plans.catalog import FireData
from cinderlake.plans.stored import merge_versions
from cinderlake.sources.parts import PartedTable
from cinderlake.sources.tables import FIRE_DISPATCH_COLUMNS, FIRE_DISPATCH_INT_COLUMNS, HYDRANT_COLUMNS, INSPECTION_COLUMNS

DWELLING = "Private Dwelling Fire"


def table(names, rows, defaults, types=None):
    fields = [StructField(n, (types or {}).get(n, StringType())) for n in names]
    return [tuple({**defaults, **row}.get(n, 7 if isinstance(f.dataType, (IntegerType, LongType)) else "x")
                  for n, f in zip(names, fields, strict=True)) for row in rows], StructType(fields)


def census_line(file_name, line_no, zipcode, width, values):
    fields = ["0"] * width
    fields[1] = f"ZCTA5 {zipcode}"
    for position, value in values.items():
        fields[position] = value
    return file_name, line_no, fields


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    """Made-up raw tables: two ZIP squares, a handful of fires, inspections and hydrants."""
    folder = str(tmp_path_factory.mktemp("city"))

    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    fire = {"incident_datetime": "3/5/2019 1:2:3 PM", "incident_close_datetime": "03/05/2019 02:00:00 PM", "zipcode": "10001",
            "incident_borough": "MANHATTAN", "incident_classification_group": "Structural Fires", "incident_classification": DWELLING}
    ints = {n: IntegerType() for n in FIRE_DISPATCH_INT_COLUMNS} | {"starfire_incident_id": LongType()}
    store("fire_dispatch", *table(FIRE_DISPATCH_COLUMNS, [
        {}, {"incident_borough": "Manhattan"}, {"zipcode": "10001\n"}, {"incident_borough": "QUEENS"},
        {"incident_datetime": "03/05/2022 01:00:00 PM"}, {"zipcode": ""}, {"zipcode": "null"}, {"ladders_assigned_quantity": None},
        {"alarm_box_location": "A, B"}, {"incident_classification_group": "Medical MFAs"},
    ], fire, ints))
    done = {"last_insp_dt": "01/02/2018", "last_insp_stat": "APPROVAL", "postcode": "10001", "borough": "MN"}
    store("inspection_raw", *table(INSPECTION_COLUMNS, [
        {}, {}, {"last_insp_stat": "NOT APPROVAL"}, {"last_insp_stat": "APPROVED"}, {"borough": "ZZ"}, {"borough": "BX", "postcode": "10451"},
        {"last_insp_dt": "01/12/2018", "postcode": "1000A"}, {"last_insp_dt": "02/30/2018"}, {"alpha": "alpha"},
    ], done))
    point = {"the_geom": "POINT (0.5 0.5)", "boro": "1"}
    store("hydrant_raw", *table(HYDRANT_COLUMNS, [
        {}, {}, {"boro": "3"}, {"the_geom": "POINT (2.5 0.5)"}, {"the_geom": "POINT (9999999999999 40.7)"}, {"boro": "9"},
    ], point))
    square = lambda x: [(x, 0.0), (x + 1, 0.0), (x + 1, 1.0), (x, 1.0), (x, 0.0)]
    store("zip_areas", [("10001", square(0.0)), ("10002", square(2.0))], "zipcode string, ring array<struct<lon: double, lat: double>>")
    store("census_files", [
        census_line("MeanIncome2011.txt", 2, "10001", 120, {4: "100"}), census_line("MeanIncome2011.txt", 3, "10002", 120, {4: "200"}),
        census_line("MedianIncome2011.txt", 2, "10001", 120, {4: "50"}),
        census_line("AgeGender2011.txt", 2, "10001", 220, {2: "30"}), census_line("AgeGender2011.txt", 3, "10002", 220, {2: "10"}),
        census_line("Population2020.txt", 2, "10001", 3, {2: "40"}), census_line("Housing2020.txt", 2, "10002", 3, {2: "5"}),
    ], "file_name string, line_no long, fields array<string>")
    return folder


EXPECTED = [
    (hydrants.hydrants_with_inspections, {("10001", "MANHATTAN", 2, 5), ("10001", "BROOKLYN", 1, 5), ("10002", "MANHATTAN", 1, None)}),
    (hydrants.coverage_by_zip, {("10001", 4, 2)}),
    (hydrants.coverage_by_borough, {("MANHATTAN", 5, 3), ("BROOKLYN", 0, 1), ("BRONX", 1, 0), (None, 1, 0)}),
    (hydrants.coverage_and_fires_by_zip, [("10001", 4, 2, 2), ("10001", 4, 2, 1), ("10001", 4, 2, 1)]),
    (hydrants.coverage_and_fires_by_borough, {("MANHATTAN", 5, 3, 3)}),
    (hydrants.fires_and_hydrants_by_borough, {("MANHATTAN", 3, 3), ("Manhattan", 1, 0), ("QUEENS", 1, 0), ("BROOKLYN", 0, 1)}),
    (census.housing_and_fires, {("MANHATTAN", 40, 5, 1, 2)}),
    (census.income_and_fires, {("MANHATTAN", 30.0, 0.0, 0.0, 0.0, 5.0, 0.0, 0.0, 0.0, 1)}),
    (census.weighted_income_and_fires, {("MANHATTAN", 125.0, 25.0, 1)}),
    (inspections.inspection_status_by_year, {(2018, 7 / 3, 7, 5, 1)}),
    (inspections.inspection_status_by_borough_year,
     {("MANHATTAN", 2018, 5 / 3, 5, 3, 1), ("BRONX", 2018, 1.0, 1, 1, 0), (None, 2018, 1.0, 1, 1, 0)}),
    (inspections.inspection_status_by_zip_year,
     {("10001", 2018, 5 / 3, 5, 3, 1), ("10451", 2018, 1.0, 1, 1, 0), (None, 2018, 1.0, 1, 1, 0)}),
    (fires.zip_borough_mismatch, {("Manhattan", "MANHATTAN", 1), ("QUEENS", "MANHATTAN", 1)}),
    (profiles.profile_incident_defects, {("Rows with incorrect schema", 1), ("ZIPCODE", 1), ("LADDERS_ASSIGNED_QUANTITY", 1)}),
]


@pytest.mark.parametrize("report,expected", EXPECTED, ids=[report.__name__ for report, _ in EXPECTED])
def test_report(spark, city, report, expected):
    assert Counter(tuple(row) for row in report(spark, city).collect()) == Counter(expected)


def test_recency_counts_from_the_newest_inspection_even_without_a_zip(spark, city):
    rows = {r.zipcode: r.days_since_inspection for r in overview.inspection_recency_by_zip(spark, city).collect()}
    assert rows == {"10001": 10, "10002": None}


def test_only_complete_fires_are_kept(spark, city):
    kept = fires.clean_fire_incidents(spark, city).collect()
    assert len(kept) == 5
    assert sorted(r.zipcode or "" for r in kept) == ["", "10001", "10001", "10001", "10001"]
    assert str(min(r.incident_datetime for r in kept)) == "2019-03-05 13:02:03"


def test_merging_versions_again_changes_nothing(spark, city, tmp_path):
    latest = fires.latest_fire_incidents(spark, city)
    assert latest.columns[0] == "starfire_incident_id" and len(latest.columns) == 16
    expected = latest.collect()
    # All made-up fires share id 7 and close together; the greatest borough text wins.
    assert [(r.starfire_incident_id, r.borough) for r in expected] == [(7, "QUEENS")]
    table = PartedTable(spark, f"{tmp_path}/fires")
    for _ in range(3):
        merge_versions(table, clean_incidents(FireData(spark, city).raw.fire_dispatch, keep_id=True))
        assert table.read().collect() == expected
