"""Every report equals its DuckDB statement, on the small tables and on the odd ones."""

import os

import pytest

from cinderlake.plans import census, fires, hydrants, inspections, overview, profiles, weather
from cinderlake.plans.catalog import standalone_sql
from cinderlake.streaming import jobs as streaming
from compare import diff, duckdb_rows

PAIRS = [
    (fires.clean_fire_incidents, fires.CLEAN_FIRE_INCIDENTS_SQL),
    (profiles.profile_incident_defects, profiles.PROFILE_INCIDENT_DEFECTS_SQL),
    (fires.incident_value_frequencies, fires.INCIDENT_VALUE_FREQUENCIES_SQL),
    (fires.response_time_summary, fires.RESPONSE_TIME_SUMMARY_SQL),
    (fires.incidents_by_borough, fires.INCIDENTS_BY_BOROUGH_SQL),
    (fires.total_fires_by_borough, fires.TOTAL_FIRES_BY_BOROUGH_SQL),
    (fires.incidents_by_borough_year, fires.INCIDENTS_BY_BOROUGH_YEAR_SQL),
    (fires.incidents_by_precinct, fires.INCIDENTS_BY_PRECINCT_SQL),
    (fires.incidents_by_group_year, fires.INCIDENTS_BY_GROUP_YEAR_SQL),
    (fires.incidents_by_class, fires.INCIDENTS_BY_CLASS_SQL),
    (fires.avg_travel_time, fires.AVG_TRAVEL_TIME_SQL),
    (fires.avg_response_time, fires.AVG_RESPONSE_TIME_SQL),
    (fires.incidents_in_period, fires.INCIDENTS_IN_PERIOD_SQL),
    (fires.incidents_by_hour_of_day, fires.INCIDENTS_BY_HOUR_OF_DAY_SQL),
    (fires.top_alarm_boxes_by_borough, fires.TOP_ALARM_BOXES_BY_BOROUGH_SQL),
    (fires.zip_borough_mismatch, fires.ZIP_BOROUGH_MISMATCH_SQL),
    (fires.median_response_time_by_borough_year, fires.MEDIAN_RESPONSE_TIME_BY_BOROUGH_YEAR_SQL),
    (fires.incidents_by_alarm_source_year, fires.INCIDENTS_BY_ALARM_SOURCE_YEAR_SQL),
    (fires.fires_by_alarm_location, fires.FIRES_BY_ALARM_LOCATION_SQL),
    (profiles.incident_duplicate_report, profiles.INCIDENT_DUPLICATE_REPORT_SQL),
    (weather.clean_weather, weather.CLEAN_WEATHER_SQL),
    (weather.weather_nan_hours_by_day, weather.WEATHER_NAN_HOURS_BY_DAY_SQL),
    (weather.temperature_range_by_year, weather.TEMPERATURE_RANGE_BY_YEAR_SQL),
    (weather.temperature_range_by_month, weather.TEMPERATURE_RANGE_BY_MONTH_SQL),
    (weather.weather_hour_coverage, weather.WEATHER_HOUR_COVERAGE_SQL),
    (weather.incidents_by_temperature, weather.INCIDENTS_BY_TEMPERATURE_SQL),
    (weather.incidents_by_precipitation, weather.INCIDENTS_BY_PRECIPITATION_SQL),
    (weather.incidents_by_windspeed, weather.INCIDENTS_BY_WINDSPEED_SQL),
    (weather.incidents_with_weather, weather.INCIDENTS_WITH_WEATHER_SQL),
    (weather.response_time_by_temperature_band, weather.RESPONSE_TIME_BY_TEMPERATURE_BAND_SQL),
    (census.clean_mean_income, census.CLEAN_MEAN_INCOME_SQL),
    (census.clean_median_income, census.CLEAN_MEDIAN_INCOME_SQL),
    (census.clean_age_sex, census.CLEAN_AGE_SEX_SQL),
    (census.combine_census, census.COMBINE_CENSUS_SQL),
    (census.combine_decennial, census.COMBINE_DECENNIAL_SQL),
    (census.income_extremes_by_year, census.INCOME_EXTREMES_BY_YEAR_SQL),
    (census.fires_per_capita_by_zip_year, census.FIRES_PER_CAPITA_BY_ZIP_YEAR_SQL),
    (census.fires_per_housing_unit_by_zip, census.FIRES_PER_HOUSING_UNIT_BY_ZIP_SQL),
    (census.income_fire_correlation_by_year, census.INCOME_FIRE_CORRELATION_BY_YEAR_SQL),
    (overview.zip_fire_safety_profile, overview.ZIP_FIRE_SAFETY_PROFILE_SQL),
    (overview.borough_year_overview, overview.BOROUGH_YEAR_OVERVIEW_SQL),
    (overview.fires_per_hydrant_by_zip, overview.FIRES_PER_HYDRANT_BY_ZIP_SQL),
    (overview.inspection_recency_by_zip, overview.INSPECTION_RECENCY_BY_ZIP_SQL),
    (fires.response_time_by_hour_of_day, fires.RESPONSE_TIME_BY_HOUR_OF_DAY_SQL),
    (inspections.clean_inspections, inspections.CLEAN_INSPECTIONS_SQL),
    (profiles.profile_borough_mentions, profiles.PROFILE_BOROUGH_MENTIONS_SQL),
    (inspections.profile_inspections_by_zip, inspections.PROFILE_INSPECTIONS_BY_ZIP_SQL),
    (inspections.profile_inspections_by_borough_year, inspections.PROFILE_INSPECTIONS_BY_BOROUGH_YEAR_SQL),
    (inspections.profile_inspections_by_zip_year, inspections.PROFILE_INSPECTIONS_BY_ZIP_YEAR_SQL),
    (inspections.avg_inspections_by_year, inspections.AVG_INSPECTIONS_BY_YEAR_SQL),
    (inspections.total_inspections_by_year, inspections.TOTAL_INSPECTIONS_BY_YEAR_SQL),
    (inspections.inspections_by_status, inspections.INSPECTIONS_BY_STATUS_SQL),
    (inspections.inspections_by_borough, inspections.INSPECTIONS_BY_BOROUGH_SQL),
    (inspections.inspections_by_zip, inspections.INSPECTIONS_BY_ZIP_SQL),
    (inspections.inspections_by_zip_in_borough, inspections.INSPECTIONS_BY_ZIP_IN_BOROUGH_SQL),
    (inspections.inspection_frequency, inspections.INSPECTION_FREQUENCY_SQL),
    (inspections.inspection_approval_rate_by_zip, inspections.INSPECTION_APPROVAL_RATE_BY_ZIP_SQL),
    (hydrants.clean_hydrants, hydrants.CLEAN_HYDRANTS_QUERY_SQL),
    (hydrants.profile_raw_hydrants, hydrants.PROFILE_RAW_HYDRANTS_SQL),
    (hydrants.assign_hydrant_zip, hydrants.ASSIGN_HYDRANT_ZIP_SQL),
    (hydrants.hydrants_by_borough, hydrants.HYDRANTS_BY_BOROUGH_SQL),
    (hydrants.hydrants_by_zip, hydrants.HYDRANTS_BY_ZIP_SQL),
    (hydrants.hydrants_by_borough_zip, hydrants.HYDRANTS_BY_BOROUGH_ZIP_SQL),
    (hydrants.hydrants_by_zip_in_borough, hydrants.HYDRANTS_BY_ZIP_IN_BOROUGH_SQL),
    (streaming.stream_clean_incidents, streaming.STREAM_CLEAN_INCIDENTS_SQL),
    (streaming.stream_fires_by_borough_hour, streaming.STREAM_FIRES_BY_BOROUGH_HOUR_SQL),
    (streaming.stream_inspection_status_counts, streaming.STREAM_INSPECTION_STATUS_COUNTS_SQL),
]


def _folders(root):
    return [f for f in ("sf0.001", "odd") if os.path.isdir(f"{root}/{f}")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_report_matches_sql(spark, data_root, folder, report, sql):
    if folder not in _folders(data_root):
        pytest.skip(f"no {folder} tables")
    data_dir = f"{data_root}/{folder}"
    df = report(spark, data_dir)
    names, expected = duckdb_rows(data_dir, standalone_sql(sql))
    assert df.columns == names
    problem = diff(df.collect(), expected)
    assert not problem, problem
