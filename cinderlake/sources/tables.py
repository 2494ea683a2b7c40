"""Readers for the raw input tables.

Raw inputs are stored as one Parquet dataset per table under a data folder:
``fire_dispatch``, ``weather_hourly``, ``census_files``, ``zip_areas``,
``hydrant_raw`` and ``inspection_raw``. Reading is lazy; only the columns a report
uses reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("fire_dispatch", "weather_hourly", "census_files", "zip_areas", "hydrant_raw", "inspection_raw")

# Source field order of the dispatch file (positions 0-28).
FIRE_DISPATCH_COLUMNS = (
    "starfire_incident_id", "incident_datetime", "alarm_box_borough", "alarm_box_number",
    "alarm_box_location", "incident_borough", "zipcode", "policeprecinct", "citycouncildistrict",
    "communitydistrict", "communityschooldistrict", "congressionaldistrict",
    "alarm_source_description_tx", "alarm_level_index_description", "highest_alarm_level",
    "incident_classification", "incident_classification_group", "dispatch_response_seconds_qy",
    "first_assignment_datetime", "first_activation_datetime", "first_on_scene_datetime",
    "incident_close_datetime", "valid_dispatch_rspns_time_indc", "valid_incident_rspns_time_indc",
    "incident_response_seconds_qy", "incident_travel_tm_seconds_qy", "engines_assigned_quantity",
    "ladders_assigned_quantity", "other_units_assigned_quantity",
)
FIRE_DISPATCH_INT_COLUMNS = frozenset({
    "alarm_box_number", "policeprecinct", "citycouncildistrict", "communitydistrict",
    "communityschooldistrict", "congressionaldistrict", "dispatch_response_seconds_qy",
    "incident_response_seconds_qy", "incident_travel_tm_seconds_qy", "engines_assigned_quantity",
    "ladders_assigned_quantity", "other_units_assigned_quantity",
})

WEATHER_MEASURES = (
    "temperature", "precipitation", "rain", "cloudcover_percent", "cloudcover_low_percent",
    "cloudcover_mid_percent", "cloudcover_high_percent", "windspeed", "winddirection",
)

# Source field order of the inspection file (positions 0-19).
INSPECTION_COLUMNS = (
    "alpha", "acct_id", "acct_owner", "premise_address", "bin", "last_insp_dt", "last_insp_stat",
    "permit_type", "permit_expiration", "premise_type", "floors", "latitude", "longitude",
    "community_board", "postcode", "borough", "council_district", "census_tract", "nta", "remarks",
)

HYDRANT_COLUMNS = ("the_geom", "boro", "unitid", "hydrant_type", "install_date", "status",
                   "flushed_date", "owner")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read raw table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class RawTables:
    """The raw inputs of one data folder, each read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
