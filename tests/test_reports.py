"""Orders, invariants, approximation bounds, models and plan shapes of the reports."""

import math
import re

from pyspark.sql import functions as F

from cinderlake.operators import cleaning
from cinderlake.operators.profiling import duplicate_ids
from cinderlake.plans import fires, hydrants, inspections, models, profiles, weather
from cinderlake.plans.catalog import FireData
from compare import plan_text


def test_sorted_reports(spark, small_dir):
    rows = fires.incidents_by_borough_year(spark, small_dir).collect()
    keys = [(r.borough is None, r.borough or "", r.incident_year is None, r.incident_year or 0) for r in rows]
    assert keys == sorted(keys)
    counts = [r.num_inspections for r in inspections.inspection_frequency(spark, small_dir).collect()]
    assert counts == sorted(counts, reverse=True)
    boroughs = [r.borough for r in fires.incidents_by_precinct(spark, small_dir).collect() if r.borough is not None]
    assert boroughs == sorted(boroughs, reverse=True)
    for report in (weather.incidents_by_temperature, weather.incidents_by_precipitation,
                   weather.incidents_by_windspeed):
        labels = [r[0] for r in report(spark, small_dir).collect()]
        assert labels == sorted(labels)
    for report in (fires.avg_travel_time, fires.avg_response_time):
        rows = report(spark, small_dir).collect()
        keys = [(r.borough is None, r.borough or "", r.year is None, r.year or 0) for r in rows]
        assert keys == sorted(keys)


def test_counts_add_up(spark, small_dir):
    data = FireData(spark, small_dir)
    n_fires = data.fires.count()
    assert sum(r[1] for r in fires.incidents_by_borough(spark, small_dir).collect()) == n_fires
    assert sorted(map(tuple, fires.incidents_by_borough(spark, small_dir).collect())) == \
        sorted(map(tuple, fires.total_fires_by_borough(spark, small_dir).collect()))
    per_column = {}
    for r in fires.incident_value_frequencies(spark, small_dir).collect():
        per_column[r.column_name] = per_column.get(r.column_name, 0) + r.row_count
    assert per_column == {"borough": n_fires, "incident_class": n_fires, "incident_class_group": n_fires}
    raw = data.raw.hydrant_raw.count()
    assert sum(r.row_count for r in hydrants.profile_raw_hydrants(spark, small_dir).collect()) == raw
    valid_time = data.raw.weather_hourly.filter(cleaning.weather_time_ok()).count()
    nan_rows = sum(r.nan_rows for r in weather.weather_nan_hours_by_day(spark, small_dir).collect())
    assert nan_rows + data.weather.count() == valid_time


def test_approximate_percentiles_within_one_percent_of_rank(spark, small_dir):
    fires_df = FireData(spark, small_dir).fires.filter(F.col("incident_datetime").isNotNull()) \
        .withColumn("year", F.year("incident_datetime"))
    groups = {}
    for r in fires_df.select("borough", "year", "response_time_seconds").collect():
        groups.setdefault((r.borough, r.year), []).append(r.response_time_seconds)
    for r in fires.approx_response_percentiles(spark, small_dir).collect():
        values = sorted(groups[(r.borough, r.year)])
        n = len(values)
        assert r.fires == n
        for q, got in ((0.5, r.p50_response_seconds), (0.9, r.p90_response_seconds)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_approximate_distinct_within_ten_percent(spark, small_dir):
    fires_df = FireData(spark, small_dir).fires.withColumn("year", F.year("incident_datetime"))
    exact = {(r[0], r[1]): (r[2], r[3]) for r in fires_df.groupBy("borough", "year").agg(
        F.count(F.lit(1)), F.countDistinct("alarm_box_number")).collect()}
    for r in fires.approx_distinct_alarm_boxes(spark, small_dir).collect():
        n, d = exact[(r.borough, r.year)]
        assert r.fires == n and abs(r.distinct_boxes - d) <= 0.1 * d


def test_top_boxes_rank_ties_by_box_number(spark, small_dir):
    rows = fires.top_alarm_boxes_by_borough(spark, small_dir, k=3).collect()
    by_borough = {}
    for r in rows:
        by_borough.setdefault(r.borough, []).append(r)
    for ranked in by_borough.values():
        ranked.sort(key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 3
        keys = [(-r.fire_count, r.alarm_box_number) for r in ranked]
        assert keys == sorted(keys)


def test_duplicate_report_counts_versions(spark, small_dir):
    rows = profiles.incident_duplicate_report(spark, small_dir).collect()
    assert rows and all(r.row_count > 1 and 1 <= r.distinct_versions <= r.row_count for r in rows)


def test_duplicate_ids_compare_whole_rows(spark):
    raw = spark.createDataFrame([
        (1, "a", None, 5), (1, None, "a", 5), (1, "a", None, 5), (1, "a", "", 5), (1, "a", None, None), (2, "a", "b", 5), (3, None, None, None),
        (3, None, None, None), (4, "ab", "c", 5), (4, "a", "bc", 5), (4, "ab", "c ", 5), (None, "a", "b", 5), (None, "a", "b", 5),
    ], "id long, street string, borough string, engines int")
    found = duplicate_ids(raw, "id")
    assert sorted(map(tuple, found.collect())) == [(1, 5, 4), (3, 2, 1), (4, 3, 3)]
    assert "Exchange\nInput" in (plan := plan_text(found)) and not re.search("Exchange\nInput.*street", plan)  # texts stay where they are


def test_response_model_beats_the_mean_on_held_out_rows(spark, small_dir):
    scored = models.response_time_model(spark, small_dir)
    rows = scored.select("split", "response_time_seconds", "predicted_response_seconds").collect()
    train = [r.response_time_seconds for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    assert train and test
    mean = sum(train) / len(train)
    model_mae = sum(abs(r.response_time_seconds - r.predicted_response_seconds) for r in test) / len(test)
    mean_mae = sum(abs(r.response_time_seconds - mean) for r in test) / len(test)
    assert model_mae < mean_mae


def test_clusters_cover_every_placed_hydrant_within_one_borough(spark, small_dir):
    clusters = models.hydrant_service_clusters(spark, small_dir, k=8).collect()
    hydrants = FireData(spark, small_dir).hydrants
    assert sum(c.hydrant_count for c in clusters) == hydrants.count()
    assert all(c.max_distance_km >= c.mean_distance_km >= 0 for c in clusters)
    per_borough = {r.borough: r[1] for r in hydrants.groupBy("borough").count().collect()}
    for borough, n in per_borough.items():
        assert sum(c.hydrant_count for c in clusters if c.borough == borough) == n  # no cluster spans two


def test_plans_stay_in_the_jvm(spark, small_dir):
    for report in (fires.fires_by_alarm_location, weather.incidents_by_temperature,
                   hydrants.coverage_and_fires_by_zip, inspections.inspection_status_by_zip_year):
        plan = plan_text(report(spark, small_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_cleaners_do_not_shuffle(spark, small_dir):
    data = FireData(spark, small_dir)
    for df in (data.fires, data.weather, data.inspections, data.clean_hydrants, data.mean_income, data.age_sex):
        assert "Exchange" not in plan_text(df)


def test_partitioning_changes_no_result(spark, small_dir):
    reports = (fires.top_alarm_boxes_by_borough, fires.median_response_time_by_borough_year,
               hydrants.assign_hydrant_zip, hydrants.coverage_by_borough, weather.incidents_by_windspeed,
               inspections.inspection_status_by_borough_year, profiles.incident_duplicate_report)
    baseline = {r.__name__: sorted(map(tuple, r(spark, small_dir).collect()), key=str) for r in reports}
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for partitions, adaptive in (("3", "false"), ("17", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            for r in reports:
                assert sorted(map(tuple, r(spark, small_dir).collect()), key=str) == baseline[r.__name__]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_borough_mention_follows_search_order(spark):
    from cinderlake.operators.profiling import profile_mentions

    # Made-up inspection fields: addresses that name other boroughs than their own.
    rows = spark.createDataFrame([
        ("12 MANHATTAN AVE", "BROOKLYN"), ("BRONX RIVER RD", "MANHATTAN"), ("brooklyn", None),
        (None, "RICHMOND / STATEN ISLAND"), ("QUEENS BLVD", "x"),
    ], "a string, b string")
    got = {r.borough: r.row_count for r in profile_mentions(rows, F.lit(False), [F.col("a")]).collect()}
    assert got == {"MANHATTAN": 1, "BRONX": 1, "RICHMOND / STATEN ISLAND": 1, "QUEENS": 1}
