"""Stored tables: reports read them, merges rewrite only what changes, and a stop leaves them whole."""

from collections import Counter

import pytest
from compare import plan_text
from pyspark.sql import functions as F

from cinderlake.plans import census, fires, hydrants, inspections, overview, stored, weather
from cinderlake.plans.catalog import FireData
from cinderlake.operators.cleaning import clean_incidents
from cinderlake.sources.parts import PartedTable
from cinderlake.streaming import jobs as streaming


def _rows(df):
    return Counter(map(str, df.collect()))


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    stored.store_tables(spark, small_dir, path)
    return path


@pytest.mark.parametrize("report", [
    fires.clean_fire_incidents, fires.incidents_in_period, weather.clean_weather, weather.incidents_by_temperature, census.combine_census,
    census.combine_decennial, census.housing_and_fires, inspections.clean_inspections, inspections.inspection_frequency,
    hydrants.hydrants_by_borough_zip, hydrants.coverage_and_fires_by_zip, overview.borough_year_overview], ids=lambda r: r.__name__)
def test_reports_give_the_same_rows_from_stored_tables(spark, small_dir, warehouse, report):
    from_tables, from_raw = report(spark, warehouse), report(spark, small_dir)
    assert from_tables.dtypes == from_raw.dtypes
    assert _rows(from_tables) == _rows(from_raw)


def test_a_period_reads_only_its_years_and_parses_nothing(spark, warehouse):
    plan = plan_text(fires.incidents_in_period(spark, warehouse, 2015, 2016))
    assert "PartitionFilters: [isnotnull(incident_year" in plan and "to_timestamp" not in plan.lower()


def test_loading_again_leaves_the_same_tables(spark, small_dir, scratch):
    first = _rows(stored.load_fire_safety_tables(spark, small_dir, scratch))
    assert len(first) == 6
    assert _rows(stored.load_fire_safety_tables(spark, small_dir, scratch)) == first


def test_only_replaced_parts_get_new_files(spark, scratch):
    table = PartedTable(spark, f"{scratch}/t")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "year int, name string")
    table.replace(rows, "year")
    before, early = table.parts(), table.read()
    table.replace(spark.createDataFrame([(2, "new")], rows.schema), "year", others_stay=True)
    assert {part for part, folder in table.parts().items() if before[part] != folder} == {"year=2"}
    assert _rows(table.read()) == _rows(spark.createDataFrame([(1, "a"), (2, "new"), (None, "d")], rows.schema))
    assert early.count() == 4  # a reader that began before still finds its files
    with pytest.raises(Exception):
        table.replace(rows.withColumn("name", F.raise_error(F.lit("stopped"))), "year")
    assert table.read().count() == 3
    table.replace(rows.limit(0), "year")
    assert table.exists() and table.read().count() == 0 and table.read().columns == ["year", "name"]


def test_merging_corrections_rewrites_only_their_buckets(spark, small_dir, scratch):
    versions = clean_incidents(FireData(spark, small_dir).raw.fire_dispatch, keep_id=True)
    table = PartedTable(spark, f"{scratch}/fires")
    stored.merge_versions(table, versions)
    latest = fires.latest_fire_incidents(spark, small_dir)
    assert _rows(table.read()) == _rows(latest)
    before = table.parts()
    assert stored.merge_versions(table, versions) == set() and table.parts() == before
    one = latest.orderBy("starfire_incident_id").limit(1)
    older = one.withColumn("incident_close_time", F.lit(None).cast("timestamp_ntz"))
    assert stored.merge_versions(table, older) == set()
    later = one.withColumns({"incident_close_time": F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"), "borough": F.lit("MOVED")})
    assert len(stored.merge_versions(table, later)) == 1
    assert sum(before[part] != folder for part, folder in table.parts().items()) == 1
    assert table.read().where("borough = 'MOVED'").count() == 1 and table.read().count() == latest.count()


def test_streamed_totals_follow_corrections_in_any_order(spark, small_dir, scratch):
    raw = FireData(spark, small_dir).raw.fire_dispatch
    expected = _rows(stored.fire_totals(fires.latest_fire_incidents(spark, small_dir)))
    assert _rows(streaming.stream_corrected_fire_totals(spark, small_dir, f"{scratch}/whole")) == expected
    for i, part in enumerate((raw, raw.where("starfire_incident_id % 2 = 0"))):  # rows that arrive twice
        part.repartition(2).write.mode("append").parquet(f"{scratch}/feed")
        for _ in range(2):  # a restart without new files
            streaming.start_corrected_incidents(spark, f"{scratch}/feed", f"{scratch}/t", f"{scratch}/progress", 1).awaitTermination()
    assert _rows(stored.fire_totals(PartedTable(spark, f"{scratch}/t").read())) == expected
