"""The cleaned tables of one data folder, each built lazily from the raw inputs, or read where
the folder holds them already cleaned (see plans.stored).

Every attribute returns a fresh lazy DataFrame; nothing is cached or collected, so
Catalyst sees each report as one plan from the raw scans and prunes columns and
pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.datetime import in_years
from cinderlake.operators import census, cleaning, spatial
from cinderlake.sources.parts import PartedTable
from cinderlake.sources.tables import RawTables


class FireData:
    """Cleaned fire-safety tables under ``data_dir``: stored ones, or else derived from the raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.raw = RawTables(spark, data_dir)

    def stored(self, name: str) -> PartedTable | None:
        table = PartedTable(self.spark, f"{self.data_dir}/{name}")
        return table if table.exists() else None

    @property
    def fires(self) -> DataFrame:
        """fire_incident: one row per complete fire record."""
        if table := self.stored("fire_incident"):
            return table.read()
        return cleaning.clean_incidents(self.raw.fire_dispatch)

    def fires_in(self, first: int, last: int) -> DataFrame:
        """Fires whose incident time falls in years ``first`` to ``last``; a stored table reads only those years."""
        table = self.stored("fire_incident")
        fires = table.read(F.col("incident_year").between(first, last)) if table else self.fires
        return fires.filter(in_years(F.col("incident_datetime"), first, last))

    @property
    def weather(self) -> DataFrame:
        """weather: well-formed, complete hourly readings."""
        if table := self.stored("weather"):
            return table.read()
        return cleaning.clean_weather(self.raw.weather_hourly)

    @property
    def inspections(self) -> DataFrame:
        """inspection: cleaned fire-prevention inspections."""
        if table := self.stored("inspection"):
            return table.read()
        return cleaning.clean_inspections(self.raw.inspection_raw)

    @property
    def clean_hydrants(self) -> DataFrame:
        """Hydrants with a known borough digit and their parsed point."""
        return cleaning.clean_hydrants(self.raw.hydrant_raw)

    @property
    def hydrants(self) -> DataFrame:
        """hydrants: cleaned hydrants placed in a ZIP area, canonical borough names."""
        if table := self.stored("hydrants"):
            return table.read()
        placed = spatial.assign_zip(self.clean_hydrants, self.raw.zip_areas)
        return placed.select(cleaning.canonical_hydrant_borough(F.col("borough")).alias("borough"),
                             "zipcode", "lon", "lat")

    @property
    def mean_income(self) -> DataFrame:
        return census.clean_mean_income(self.raw.census_files)

    @property
    def median_income(self) -> DataFrame:
        return census.clean_median_income(self.raw.census_files)

    @property
    def age_sex(self) -> DataFrame:
        return census.clean_age_sex(self.raw.census_files)

    @property
    def census(self) -> DataFrame:
        """census: one row per (year, zipcode) with income and population."""
        if table := self.stored("census"):
            return table.read()
        return census.combine_census(self.raw.census_files)

    @property
    def decennial(self) -> DataFrame:
        """decennial: 2020 population and housing units per ZIP."""
        if table := self.stored("decennial"):
            return table.read()
        return census.combine_decennial(self.raw.census_files)


# ---------------------------------------------------------------------------
# The same cleaned tables written as DuckDB SQL over the raw tables. They state
# the cleaning rules independently of the DataFrame code above, and the tests
# compare the two. ``standalone_sql`` prefixes a report's SQL with the tables it
# reads, so each report is one self-contained statement.
# ---------------------------------------------------------------------------

FIRE_INCIDENT_SQL = r"""
SELECT
  incident_borough AS borough,
  CASE WHEN regexp_full_match(zipcode, '[0-9]+') THEN zipcode END AS zipcode,
  array_to_string(list_transform(
      list_filter(string_split_regex(upper(alarm_box_location), '\s+'), lambda t: t <> ''),
      lambda t: CASE t
        WHEN 'STREET' THEN 'ST' WHEN 'AVENUE' THEN 'AVE' WHEN 'AV' THEN 'AVE' WHEN 'AV.' THEN 'AVE'
        WHEN 'ROAD' THEN 'RD' WHEN 'RD.' THEN 'RD' WHEN 'LANE' THEN 'LN' WHEN 'DRIVE' THEN 'DR'
        WHEN 'BOULEVARD' THEN 'BLVD' WHEN 'PLACE' THEN 'PL' WHEN 'SQUARE' THEN 'SQ' WHEN 'SQ.' THEN 'SQ'
        WHEN 'TURNPIKE' THEN 'TPKE' WHEN 'HIGHWAY' THEN 'HWY' WHEN 'PARKWAY' THEN 'PKWY'
        WHEN 'EXPRESSWAY' THEN 'EXPY' WHEN 'PLAZA' THEN 'PZ' WHEN 'COURT' THEN 'CT' WHEN 'CT.' THEN 'CT'
        ELSE t END), ' ') AS alarm_location,
  incident_classification_group AS incident_class_group,
  incident_classification AS incident_class,
  try_strptime(incident_datetime, '%m/%d/%Y %I:%M:%S %p') AS incident_datetime,
  try_strptime(incident_close_datetime, '%m/%d/%Y %I:%M:%S %p') AS incident_close_time,
  CAST(incident_response_seconds_qy AS INTEGER) AS response_time_seconds,
  CAST(incident_travel_tm_seconds_qy AS INTEGER) AS travel_time_seconds,
  CAST(alarm_box_number AS INTEGER) AS alarm_box_number,
  CAST(policeprecinct AS INTEGER) AS police_precinct,
  alarm_source_description_tx AS alarm_src,
  CAST(engines_assigned_quantity AS INTEGER) AS engines_assigned,
  CAST(ladders_assigned_quantity AS INTEGER) AS ladders_assigned,
  date_trunc('hour', try_strptime(incident_datetime, '%m/%d/%Y %I:%M:%S %p') + INTERVAL 30 MINUTE)
    AS incident_rounded_datetime
FROM fire_dispatch
WHERE lower(incident_classification_group) LIKE '%fires%'
  AND coalesce(incident_borough, '') <> '' AND lower(incident_borough) <> 'null'
  AND coalesce(zipcode, '') <> '' AND lower(zipcode) <> 'null'
  AND coalesce(alarm_box_location, '') <> '' AND lower(alarm_box_location) <> 'null'
  AND coalesce(incident_classification_group, '') <> '' AND lower(incident_classification_group) <> 'null'
  AND coalesce(incident_classification, '') <> '' AND lower(incident_classification) <> 'null'
  AND coalesce(incident_datetime, '') <> '' AND lower(incident_datetime) <> 'null'
  AND coalesce(incident_close_datetime, '') <> '' AND lower(incident_close_datetime) <> 'null'
  AND coalesce(alarm_source_description_tx, '') <> '' AND lower(alarm_source_description_tx) <> 'null'
  AND incident_response_seconds_qy IS NOT NULL AND incident_travel_tm_seconds_qy IS NOT NULL
  AND alarm_box_number IS NOT NULL AND policeprecinct IS NOT NULL
  AND engines_assigned_quantity IS NOT NULL AND ladders_assigned_quantity IS NOT NULL
  AND other_units_assigned_quantity IS NOT NULL
  AND NOT contains(concat_ws('|', incident_datetime, alarm_box_borough, alarm_box_location, incident_borough,
      zipcode, alarm_source_description_tx, alarm_level_index_description, highest_alarm_level,
      incident_classification, incident_classification_group, first_assignment_datetime,
      first_activation_datetime, first_on_scene_datetime, incident_close_datetime,
      valid_dispatch_rspns_time_indc, valid_incident_rspns_time_indc), ',')
"""

# NaN is tested on the text form: DuckDB's Parquet statistics leave NaN out, and a
# numeric NaN test can be folded away from them.
WEATHER_SQL = r"""
SELECT try_strptime(capture_time, '%Y-%m-%dT%H:%M') AS capture_time,
  temperature, precipitation, rain, cloudcover_percent, cloudcover_low_percent, cloudcover_mid_percent,
  cloudcover_high_percent, windspeed, winddirection
FROM weather_hourly
WHERE strftime(try_strptime(capture_time, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = capture_time
  AND lower(CAST(temperature AS VARCHAR)) <> 'nan'
  AND lower(CAST(precipitation AS VARCHAR)) <> 'nan'
  AND lower(CAST(rain AS VARCHAR)) <> 'nan'
  AND lower(CAST(cloudcover_percent AS VARCHAR)) <> 'nan'
  AND lower(CAST(cloudcover_low_percent AS VARCHAR)) <> 'nan'
  AND lower(CAST(cloudcover_mid_percent AS VARCHAR)) <> 'nan'
  AND lower(CAST(cloudcover_high_percent AS VARCHAR)) <> 'nan'
  AND lower(CAST(windspeed AS VARCHAR)) <> 'nan'
  AND lower(CAST(winddirection AS VARCHAR)) <> 'nan'
"""

INSPECTION_SQL = r"""
SELECT CAST(try_strptime(d, '%m/%d/%Y') AS DATE) AS insp_date,
  s AS status,
  CASE WHEN regexp_full_match(p, '[0-9]{5}') THEN p END AS zipcode,
  CASE c WHEN 'MN' THEN 'MANHATTAN' WHEN 'BX' THEN 'BRONX' WHEN 'BK' THEN 'BROOKLYN'
         WHEN 'QN' THEN 'QUEENS' WHEN 'SI' THEN 'RICHMOND / STATEN ISLAND' END AS borough,
  CAST(year(try_strptime(d, '%m/%d/%Y')) AS INTEGER) AS year
FROM (
  SELECT alpha, remarks,
    regexp_replace(coalesce(last_insp_dt, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d,
    regexp_replace(coalesce(last_insp_stat, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s,
    regexp_replace(coalesce(postcode, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p,
    regexp_replace(coalesce(borough, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c
  FROM inspection_raw)
WHERE NOT starts_with(alpha, 'alpha')
  AND coalesce(remarks, '') <> ''
  AND length(d) = 10 AND regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND try_strptime(d, '%m/%d/%Y') IS NOT NULL
  AND (starts_with(s, 'APP') OR starts_with(s, 'NOT'))
  AND length(p) = 5 AND length(c) = 2
"""

CLEAN_HYDRANTS_SQL = r"""
SELECT CASE b WHEN '1' THEN 'Manhattan' WHEN '2' THEN 'Bronx' WHEN '3' THEN 'Brooklyn'
              WHEN '4' THEN 'Queens' WHEN '5' THEN 'Staten Island' END AS borough,
  CASE WHEN ok THEN CAST(x AS DOUBLE) END AS lon,
  CASE WHEN ok THEN CAST(y AS DOUBLE) END AS lat
FROM (
  SELECT b, x, y,
    coalesce(regexp_full_match(g, 'POINT \([^ ()]+ [^ ()]+\)')
      AND regexp_full_match(x, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)')
      AND regexp_full_match(y, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS ok
  FROM (
    SELECT g, b,
      regexp_extract(g, '^POINT \(([^ ()]+) ([^ ()]+)\)$', 1) AS x,
      regexp_extract(g, '^POINT \(([^ ()]+) ([^ ()]+)\)$', 2) AS y
    FROM (
      SELECT regexp_replace(the_geom, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS g,
             regexp_replace(boro, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b
      FROM hydrant_raw
      WHERE coalesce(the_geom, '') <> '' AND coalesce(boro, '') <> '' AND coalesce(owner, '') <> '')
    WHERE b IN ('1', '2', '3', '4', '5')))
"""

# Brute force: every point against every edge of every ring, in exact integer
# arithmetic on coordinates scaled by 1e7.
HYDRANTS_SQL = r"""
SELECT CASE h.borough WHEN 'Manhattan' THEN 'MANHATTAN' WHEN 'Bronx' THEN 'BRONX'
         WHEN 'Brooklyn' THEN 'BROOKLYN' WHEN 'Queens' THEN 'QUEENS'
         WHEN 'Staten Island' THEN 'RICHMOND / STATEN ISLAND' END AS borough,
       z.zipcode, h.lon, h.lat
FROM (SELECT row_number() OVER () AS pid, borough, lon, lat,
             CAST(round(lon * 10000000) AS HUGEINT) AS px, CAST(round(lat * 10000000) AS HUGEINT) AS py
      FROM clean_hydrants WHERE lon IS NOT NULL AND lat IS NOT NULL) h
JOIN (
  SELECT pid, min(zipcode) AS zipcode FROM (
    SELECT p.pid, e.zipcode, e.rid,
      bool_or((e.x2 - e.x1) * (p.py - e.y1) = (e.y2 - e.y1) * (p.px - e.x1)
              AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
              AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
      sum(CASE WHEN (e.y1 > p.py) <> (e.y2 > p.py)
                AND ((e.y2 > e.y1 AND (p.px - e.x1) * (e.y2 - e.y1) < (p.py - e.y1) * (e.x2 - e.x1))
                  OR (e.y2 < e.y1 AND (p.px - e.x1) * (e.y2 - e.y1) > (p.py - e.y1) * (e.x2 - e.x1)))
               THEN 1 ELSE 0 END) AS crossings
    FROM (SELECT row_number() OVER () AS pid,
                 CAST(round(lon * 10000000) AS HUGEINT) AS px, CAST(round(lat * 10000000) AS HUGEINT) AS py
          FROM clean_hydrants WHERE lon IS NOT NULL AND lat IS NOT NULL) p,
         (SELECT zipcode, rid,
                 CAST(round(ring[i].lon * 10000000) AS HUGEINT) AS x1,
                 CAST(round(ring[i].lat * 10000000) AS HUGEINT) AS y1,
                 CAST(round(ring[i + 1].lon * 10000000) AS HUGEINT) AS x2,
                 CAST(round(ring[i + 1].lat * 10000000) AS HUGEINT) AS y2
          FROM (SELECT zipcode, row_number() OVER () AS rid, ring FROM zip_areas) r,
               range(1, CAST(len(r.ring) AS BIGINT)) t(i)) e
    GROUP BY p.pid, e.zipcode, e.rid)
  WHERE on_edge OR crossings % 2 = 1
  GROUP BY pid) z ON h.pid = z.pid
"""

MEAN_INCOME_SQL = r"""
SELECT year, zipcode,
  CASE WHEN v1 IN ('N', '-') THEN 0.0 ELSE TRY_CAST(v1 AS DOUBLE) END AS mean_income,
  CASE WHEN v2 IN ('N', '-') THEN 0.0 ELSE TRY_CAST(v2 AS DOUBLE) END AS mean_income_white,
  CASE WHEN v3 IN ('N', '-') THEN 0.0 ELSE TRY_CAST(v3 AS DOUBLE) END AS mean_income_black,
  CASE WHEN v4 IN ('N', '-') THEN 0.0 ELSE TRY_CAST(v4 AS DOUBLE) END AS mean_income_asian
FROM (
  SELECT year, split_part(fields[2], ' ', 2) AS zipcode,
    CASE WHEN year <= 2016 THEN fields[5] ELSE fields[115] END AS v1,
    CASE WHEN year <= 2016 THEN fields[65] ELSE fields[153] END AS v2,
    CASE WHEN year <= 2016 THEN fields[69] ELSE fields[155] END AS v3,
    CASE WHEN year <= 2016 THEN fields[77] ELSE fields[159] END AS v4,
    fields, len(fields) AS n
  FROM (SELECT CAST(regexp_extract(file_name, '^MeanIncome([0-9]{4})\.txt$', 1) AS INTEGER) AS year, fields
        FROM census_files WHERE regexp_full_match(file_name, 'MeanIncome[0-9]{4}\.txt')))
WHERE year BETWEEN 2011 AND 2020
  AND coalesce(fields[1] NOT IN ('GEO_ID', 'Geography'), true)
  AND n >= CASE WHEN year <= 2016 THEN 110 ELSE 159 END
  AND coalesce(zipcode, '') <> ''
"""

MEDIAN_INCOME_SQL = r"""
SELECT year, zipcode,
  CASE WHEN v1 IN ('**', '-', '(X)') THEN 0.0 WHEN v1 = '"250,000+"' THEN 250000.0 ELSE TRY_CAST(v1 AS DOUBLE) END
    AS median_income,
  CASE WHEN v2 IN ('**', '-', '(X)') THEN 0.0 WHEN v2 = '"250,000+"' THEN 250000.0 ELSE TRY_CAST(v2 AS DOUBLE) END
    AS median_income_white,
  CASE WHEN v3 IN ('**', '-', '(X)') THEN 0.0 WHEN v3 = '"250,000+"' THEN 250000.0 ELSE TRY_CAST(v3 AS DOUBLE) END
    AS median_income_black,
  CASE WHEN v4 IN ('**', '-', '(X)') THEN 0.0 WHEN v4 = '"250,000+"' THEN 250000.0 ELSE TRY_CAST(v4 AS DOUBLE) END
    AS median_income_asian
FROM (
  SELECT year, split_part(fields[2], ' ', 2) AS zipcode,
    CASE WHEN year <= 2016 THEN fields[5] ELSE fields[163] END AS v1,
    CASE WHEN year <= 2016 THEN fields[9] ELSE fields[165] END AS v2,
    CASE WHEN year <= 2016 THEN fields[13] ELSE fields[167] END AS v3,
    CASE WHEN year <= 2016 THEN fields[21] ELSE fields[171] END AS v4,
    fields, len(fields) AS n
  FROM (SELECT CAST(regexp_extract(file_name, '^MedianIncome([0-9]{4})\.txt$', 1) AS INTEGER) AS year, fields
        FROM census_files WHERE regexp_full_match(file_name, 'MedianIncome[0-9]{4}\.txt')))
WHERE year BETWEEN 2011 AND 2020
  AND coalesce(fields[1] NOT IN ('GEO_ID', 'Geography'), true)
  AND n >= CASE WHEN year <= 2016 THEN 110 ELSE 171 END
  AND coalesce(zipcode, '') <> ''
"""

AGE_SEX_SQL = r"""
SELECT year, zipcode, tot_pop, male_pop, female_pop,
  list_transform(range(0, 18), lambda b: {
    'band': CAST(b AS INTEGER),
    'total': CASE WHEN fields[b * 6 + 9] IN ('**', '-') THEN 0
                  WHEN year <= 2016 THEN CAST((CAST(TRY_CAST(fields[b * 6 + 9] AS DECIMAL(20, 6)) * 1000000 AS HUGEINT)
                                         * tot_pop) // 100000000 AS BIGINT)
                  WHEN regexp_full_match(trim(fields[b * 6 + 9]), '[+-]?[0-9]+') THEN TRY_CAST(fields[b * 6 + 9] AS BIGINT) END,
    'male': CASE WHEN fields[b * 6 + 11] IN ('**', '-') THEN 0
                 WHEN year <= 2016 THEN CAST((CAST(TRY_CAST(fields[b * 6 + 11] AS DECIMAL(20, 6)) * 1000000 AS HUGEINT)
                                        * male_pop) // 100000000 AS BIGINT)
                 WHEN regexp_full_match(trim(fields[b * 6 + 11]), '[+-]?[0-9]+') THEN TRY_CAST(fields[b * 6 + 11] AS BIGINT) END,
    'female': CASE WHEN fields[b * 6 + 13] IN ('**', '-') THEN 0
                   WHEN year <= 2016 THEN CAST((CAST(TRY_CAST(fields[b * 6 + 13] AS DECIMAL(20, 6)) * 1000000 AS HUGEINT)
                                          * female_pop) // 100000000 AS BIGINT)
                   WHEN regexp_full_match(trim(fields[b * 6 + 13]), '[+-]?[0-9]+') THEN TRY_CAST(fields[b * 6 + 13] AS BIGINT) END
  }) AS age_bands
FROM (
  SELECT year, split_part(fields[2], ' ', 2) AS zipcode, fields,
    CASE WHEN regexp_full_match(trim(fields[3]), '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS INTEGER) END AS tot_pop,
    CASE WHEN regexp_full_match(trim(fields[5]), '[+-]?[0-9]+') THEN TRY_CAST(fields[5] AS INTEGER) END AS male_pop,
    CASE WHEN regexp_full_match(trim(fields[7]), '[+-]?[0-9]+') THEN TRY_CAST(fields[7] AS INTEGER) END AS female_pop
  FROM (SELECT CAST(regexp_extract(file_name, '^AgeGender([0-9]{4})\.txt$', 1) AS INTEGER) AS year, fields
        FROM census_files WHERE regexp_full_match(file_name, 'AgeGender[0-9]{4}\.txt'))
  WHERE year BETWEEN 2011 AND 2020
    AND coalesce(fields[1] NOT IN ('GEO_ID', 'Geography'), true)
    AND len(fields) >= 218
    AND coalesce(split_part(fields[2], ' ', 2), '') <> '')
"""

_BOROUGH_OF_ZIP_SQL = r"""CASE WHEN TRY_CAST({z} AS BIGINT) IS NULL THEN NULL
         WHEN TRY_CAST({z} AS BIGINT) BETWEEN 10001 AND 10282 THEN 'MANHATTAN'
         WHEN TRY_CAST({z} AS BIGINT) BETWEEN 10301 AND 10314 THEN 'RICHMOND / STATEN ISLAND'
         WHEN TRY_CAST({z} AS BIGINT) BETWEEN 10451 AND 10475 THEN 'BRONX'
         WHEN TRY_CAST({z} AS BIGINT) BETWEEN 11201 AND 11256 THEN 'BROOKLYN'
         ELSE 'QUEENS' END"""


def borough_of_zip_sql(zip_expr: str) -> str:
    """SQL expression for the borough of a ZIP code by numeric range."""
    return _BOROUGH_OF_ZIP_SQL.format(z=zip_expr)


CENSUS_SQL = r"""
SELECT year, zipcode, """ + borough_of_zip_sql("zipcode") + r""" AS borough,
  coalesce(mean_income, 0.0) AS mean_income, coalesce(mean_income_white, 0.0) AS mean_income_white,
  coalesce(mean_income_black, 0.0) AS mean_income_black, coalesce(mean_income_asian, 0.0) AS mean_income_asian,
  coalesce(median_income, 0.0) AS median_income, coalesce(median_income_white, 0.0) AS median_income_white,
  coalesce(median_income_black, 0.0) AS median_income_black,
  coalesce(median_income_asian, 0.0) AS median_income_asian,
  CAST(coalesce(tot_pop, 0) AS INTEGER) AS tot_pop, CAST(coalesce(male_pop, 0) AS INTEGER) AS male_pop,
  CAST(coalesce(female_pop, 0) AS INTEGER) AS female_pop
FROM (SELECT * FROM mean_income QUALIFY row_number() OVER (PARTITION BY year, zipcode ORDER BY
        mean_income DESC NULLS LAST, mean_income_white DESC NULLS LAST, mean_income_black DESC NULLS LAST,
        mean_income_asian DESC NULLS LAST) = 1) m
FULL OUTER JOIN (SELECT * FROM median_income QUALIFY row_number() OVER (PARTITION BY year, zipcode ORDER BY
        median_income DESC NULLS LAST, median_income_white DESC NULLS LAST, median_income_black DESC NULLS LAST,
        median_income_asian DESC NULLS LAST) = 1) d USING (year, zipcode)
FULL OUTER JOIN (SELECT year, zipcode, tot_pop, male_pop, female_pop FROM age_sex QUALIFY row_number() OVER (
        PARTITION BY year, zipcode ORDER BY tot_pop DESC NULLS LAST, male_pop DESC NULLS LAST,
        female_pop DESC NULLS LAST) = 1) a USING (year, zipcode)
"""

DECENNIAL_SQL = r"""
WITH lines AS (
  SELECT file_name, split_part(fields[2], ' ', 2) AS zipcode,
    CASE WHEN regexp_full_match(trim(fields[3]), '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS INTEGER) END AS v
  FROM census_files
  WHERE file_name IN ('Population2020.txt', 'Housing2020.txt') AND len(fields) >= 3
    AND coalesce(fields[1] NOT IN ('GEO_ID', 'Geography'), true)
    AND coalesce(split_part(fields[2], ' ', 2), '') <> '')
SELECT zipcode, """ + borough_of_zip_sql("zipcode") + r""" AS borough, population, housing_units
FROM (SELECT zipcode, max(v) AS population FROM lines WHERE file_name = 'Population2020.txt' GROUP BY zipcode) p
FULL OUTER JOIN (SELECT zipcode, max(v) AS housing_units FROM lines WHERE file_name = 'Housing2020.txt'
                 GROUP BY zipcode) h USING (zipcode)
"""

# Cleaned tables in dependency order: (name, SQL over raw tables and earlier names).
CLEANED_TABLE_SQL = (
    ("fire_incident", FIRE_INCIDENT_SQL),
    ("weather", WEATHER_SQL),
    ("inspection", INSPECTION_SQL),
    ("clean_hydrants", CLEAN_HYDRANTS_SQL),
    ("hydrants", HYDRANTS_SQL),
    ("mean_income", MEAN_INCOME_SQL),
    ("median_income", MEDIAN_INCOME_SQL),
    ("age_sex", AGE_SEX_SQL),
    ("census", CENSUS_SQL),
    ("decennial", DECENNIAL_SQL),
)


def standalone_sql(body: str) -> str:
    """Prefix ``body`` with WITH-clauses for every cleaned table it needs."""
    import re

    needed: set[str] = set()
    texts = dict(CLEANED_TABLE_SQL)

    def visit(text: str) -> None:
        for name, _ in CLEANED_TABLE_SQL:
            if name not in needed and re.search(rf"\b{name}\b", text):
                needed.add(name)
                visit(texts[name])

    visit(body)
    ctes = [f"{name} AS ({sql})" for name, sql in CLEANED_TABLE_SQL if name in needed]
    if not ctes:
        return body
    text = body.strip()
    if text[:4].upper() == "WITH":
        return f"WITH {', '.join(ctes)},\n{text[4:].lstrip()}"
    return f"WITH {', '.join(ctes)}\n{text}"
