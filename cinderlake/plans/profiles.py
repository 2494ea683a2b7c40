"""Data-quality reports on the raw dispatch and inspection files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinderlake.operators import profiling
from cinderlake.operators.cleaning import inspection_fields
from cinderlake.plans.catalog import FireData


def profile_incident_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dispatch rows per first defect, showing how complete the file is."""
    return profiling.profile_first_defect(FireData(spark, data_dir).raw.fire_dispatch)


def incident_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident ids that occur in more than one raw row, with rows and distinct versions."""
    return profiling.duplicate_ids(FireData(spark, data_dir).raw.fire_dispatch)


def profile_borough_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection rows per borough name found anywhere in them, raw and cleaned."""
    keep, cleaned = inspection_fields()
    return profiling.profile_mentions(FireData(spark, data_dir).raw.inspection_raw, keep, cleaned)


# DuckDB statements of the same reports over the raw and cleaned tables (see catalog.standalone_sql).
_DISPATCH_TEXT = ("incident_datetime, alarm_box_borough, alarm_box_location, incident_borough, zipcode, "
                  "alarm_source_description_tx, alarm_level_index_description, highest_alarm_level, "
                  "incident_classification, incident_classification_group, first_assignment_datetime, "
                  "first_activation_datetime, first_on_scene_datetime, incident_close_datetime, "
                  "valid_dispatch_rspns_time_indc, valid_incident_rspns_time_indc")
PROFILE_INCIDENT_DEFECTS_SQL = f"""
SELECT defect, count(*) AS row_count FROM (
  SELECT CASE
    WHEN other_units_assigned_quantity IS NULL OR contains(concat_ws('|', {_DISPATCH_TEXT}), ',')
      THEN 'Rows with incorrect schema'
    WHEN starfire_incident_id IS NULL THEN 'STARFIRE_INCIDENT_ID'
    WHEN coalesce(incident_datetime, '') = '' THEN 'INCIDENT_DATETIME'
    WHEN coalesce(alarm_box_borough, '') = '' THEN 'ALARM_BOX_BOROUGH'
    WHEN alarm_box_number IS NULL THEN 'ALARM_BOX_NUMBER'
    WHEN coalesce(alarm_box_location, '') = '' THEN 'ALARM_BOX_LOCATION'
    WHEN coalesce(incident_borough, '') = '' THEN 'INCIDENT_BOROUGH'
    WHEN coalesce(zipcode, '') = '' THEN 'ZIPCODE'
    WHEN policeprecinct IS NULL THEN 'POLICEPRECINCT'
    WHEN citycouncildistrict IS NULL THEN 'CITYCOUNCILDISTRICT'
    WHEN communitydistrict IS NULL THEN 'COMMUNITYDISTRICT'
    WHEN communityschooldistrict IS NULL THEN 'COMMUNITYSCHOOLDISTRICT'
    WHEN congressionaldistrict IS NULL THEN 'CONGRESSIONALDISTRICT'
    WHEN coalesce(alarm_source_description_tx, '') = '' THEN 'ALARM_SOURCE_DESCRIPTION_TX'
    WHEN coalesce(alarm_level_index_description, '') = '' THEN 'ALARM_LEVEL_INDEX_DESCRIPTION'
    WHEN coalesce(highest_alarm_level, '') = '' THEN 'HIGHEST_ALARM_LEVEL'
    WHEN coalesce(incident_classification, '') = '' THEN 'INCIDENT_CLASSIFICATION'
    WHEN coalesce(incident_classification_group, '') = '' THEN 'INCIDENT_CLASSIFICATION_GROUP'
    WHEN dispatch_response_seconds_qy IS NULL THEN 'DISPATCH_RESPONSE_SECONDS_QY'
    WHEN coalesce(first_assignment_datetime, '') = '' THEN 'FIRST_ASSIGNMENT_DATETIME'
    WHEN coalesce(first_activation_datetime, '') = '' THEN 'FIRST_ACTIVATION_DATETIME'
    WHEN coalesce(first_on_scene_datetime, '') = '' THEN 'FIRST_ON_SCENE_DATETIME'
    WHEN coalesce(incident_close_datetime, '') = '' THEN 'INCIDENT_CLOSE_DATETIME'
    WHEN coalesce(valid_dispatch_rspns_time_indc, '') = '' THEN 'VALID_DISPATCH_RSPNS_TIME_INDC'
    WHEN coalesce(valid_incident_rspns_time_indc, '') = '' THEN 'VALID_INCIDENT_RSPNS_TIME_INDC'
    WHEN incident_response_seconds_qy IS NULL THEN 'INCIDENT_RESPONSE_SECONDS_QY'
    WHEN incident_travel_tm_seconds_qy IS NULL THEN 'INCIDENT_TRAVEL_TM_SECONDS_QY'
    WHEN engines_assigned_quantity IS NULL THEN 'ENGINES_ASSIGNED_QUANTITY'
    WHEN ladders_assigned_quantity IS NULL THEN 'LADDERS_ASSIGNED_QUANTITY'
    END AS defect
  FROM fire_dispatch)
WHERE defect IS NOT NULL GROUP BY defect"""
INCIDENT_DUPLICATE_REPORT_SQL = """
SELECT starfire_incident_id, count(*) AS row_count, count(DISTINCT d) AS distinct_versions
FROM (SELECT starfire_incident_id, fire_dispatch AS d FROM fire_dispatch)
GROUP BY starfire_incident_id HAVING count(*) > 1"""
_MENTION_SQL = """CASE WHEN contains({t}, 'BRONX') THEN 'BRONX' WHEN contains({t}, 'MANHATTAN') THEN 'MANHATTAN'
  WHEN contains({t}, 'BROOKLYN') THEN 'BROOKLYN' WHEN contains({t}, 'QUEENS') THEN 'QUEENS'
  WHEN contains({t}, 'RICHMOND / STATEN ISLAND') THEN 'RICHMOND / STATEN ISLAND' END"""
PROFILE_BOROUGH_MENTIONS_SQL = f"""
SELECT stage, borough, count(*) AS row_count FROM (
  SELECT 'raw' AS stage, {_MENTION_SQL.format(t="concat_ws(chr(10), alpha, acct_id, acct_owner, premise_address, "
                                               "bin, last_insp_dt, last_insp_stat, permit_type, permit_expiration, "
                                               "premise_type, floors, latitude, longitude, community_board, "
                                               "postcode, borough, council_district, census_tract, nta, remarks)")}
    AS borough FROM inspection_raw
  UNION ALL
  SELECT 'clean', {_MENTION_SQL.format(t="concat_ws(chr(10), strftime(insp_date, '%Y-%m-%d'), status, zipcode, "
                                         "borough, CAST(year AS VARCHAR))")}
  FROM inspection)
WHERE borough IS NOT NULL GROUP BY ALL"""
