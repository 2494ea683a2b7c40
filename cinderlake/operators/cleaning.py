"""Cleaning pipelines: raw records to the fire_incident, weather, inspection and
hydrant tables.

Each cleaner is a single narrow stage (filter + project) with no shuffle, so it
scales with the number of input files and keeps Spark's whole-stage code generation.
Repeated rows are kept; deduplication is a separate, explicit report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinderlake.functions.datetime import parse_iso_minute, parse_us_date, parse_us_timestamp, round_to_hour
from cinderlake.functions.geo import parse_point
from cinderlake.functions.places import HYDRANT_DIGITS, INSPECTION_CODES, TITLE_TO_CANONICAL, decode
from cinderlake.functions.text import all_digits, control_trim, is_missing, normalize_address
from cinderlake.sources.tables import WEATHER_MEASURES

# Dispatch columns a fire record must carry, in the order they are checked.
FIRE_REQUIRED = (
    "incident_borough", "zipcode", "alarm_box_location", "incident_classification_group",
    "incident_classification", "incident_datetime", "incident_close_datetime",
    "incident_response_seconds_qy", "incident_travel_tm_seconds_qy", "alarm_box_number",
    "policeprecinct", "alarm_source_description_tx", "engines_assigned_quantity",
    "ladders_assigned_quantity", "other_units_assigned_quantity",
)

FIRE_INCIDENT_COLUMNS = (
    "borough", "zipcode", "alarm_location", "incident_class_group", "incident_class",
    "incident_datetime", "incident_close_time", "response_time_seconds", "travel_time_seconds",
    "alarm_box_number", "police_precinct", "alarm_src", "engines_assigned", "ladders_assigned",
    "incident_rounded_datetime",
)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def line_would_split(df: DataFrame):
    """True when any text column holds a comma, so its comma-separated source line
    would not keep its field count."""
    cols = [F.col(c) for c in _text_columns(df)]
    return F.coalesce(F.concat_ws("\n", *cols).contains(","), F.lit(False))


def is_fire_record(df: DataFrame):
    """Condition that keeps complete fire records of a raw dispatch table."""
    text = set(_text_columns(df))
    cond = F.coalesce(F.lower(F.col("incident_classification_group")).contains("fires"), F.lit(False))
    for name in FIRE_REQUIRED:
        col = F.col(name)
        cond = cond & ~(is_missing(col, null_words=True) if name in text else col.isNull())
    return cond & ~line_would_split(df)


def clean_incidents(dispatch: DataFrame, keep_id: bool = False) -> DataFrame:
    """Raw dispatch records to the fire_incident table.

    Keeps rows whose class group mentions 'fires' (any case) and whose required
    fields are present and not the word 'null'. Values are not trimmed. Times are
    parsed from 12-hour text, the address is normalized, a ZIP that is not all digits
    becomes NULL, and the incident time rounded to the hour is added.

    ``keep_id`` puts the incident's id in front.

    The projection is staged so the hour rounding reuses each parsed time instead
    of parsing the text again.
    """
    ids = ["starfire_incident_id"] if keep_id else []
    kept = dispatch.filter(is_fire_record(dispatch)).select(
        *ids,
        F.col("incident_borough").alias("borough"),
        F.when(all_digits(F.col("zipcode")), F.col("zipcode")).alias("zipcode"),
        normalize_address(F.col("alarm_box_location")).alias("alarm_location"),
        F.col("incident_classification_group").alias("incident_class_group"),
        F.col("incident_classification").alias("incident_class"),
        parse_us_timestamp(F.col("incident_datetime")).alias("incident_datetime"),
        parse_us_timestamp(F.col("incident_close_datetime")).alias("incident_close_time"),
        F.col("incident_response_seconds_qy").cast("int").alias("response_time_seconds"),
        F.col("incident_travel_tm_seconds_qy").cast("int").alias("travel_time_seconds"),
        F.col("alarm_box_number").cast("int").alias("alarm_box_number"),
        F.col("policeprecinct").cast("int").alias("police_precinct"),
        F.col("alarm_source_description_tx").alias("alarm_src"),
        F.col("engines_assigned_quantity").cast("int").alias("engines_assigned"),
        F.col("ladders_assigned_quantity").cast("int").alias("ladders_assigned"),
    )
    rounded = round_to_hour(F.col("incident_datetime")).alias("incident_rounded_datetime")
    return kept.select(*ids, *FIRE_INCIDENT_COLUMNS[:-1], rounded)


def weather_time_ok():
    """Condition: capture_time is strict 'yyyy-MM-ddTHH:mm' text of a real time."""
    return parse_iso_minute(F.col("capture_time")).isNotNull()


def weather_complete(measures=WEATHER_MEASURES):
    """Condition: every measure is present and not NaN."""
    cond = F.lit(True)
    for m in measures:
        cond = cond & F.col(m).isNotNull() & ~F.isnan(F.col(m))
    return cond


def clean_weather(raw: DataFrame) -> DataFrame:
    """Keep well-formed, complete hourly readings; capture_time becomes ``timestamp_ntz``.

    Repeated hours and repeated rows are kept; measures are not range-checked.
    """
    return raw.select(parse_iso_minute(F.col("capture_time")).alias("_time"), *WEATHER_MEASURES).filter(
        F.col("_time").isNotNull() & weather_complete()).select(
        F.col("_time").alias("capture_time"), *[F.col(m).cast("double").alias(m) for m in WEATHER_MEASURES])


def inspection_fields() -> tuple[Column, list[Column]]:
    """Whether a raw inspection row is kept, and the columns of the cleaned row.

    Header rows and short source lines (no remarks) are dropped. After a control-character
    trim a row needs a valid 10-character MM/dd/yyyy date, a status starting 'APP' or 'NOT',
    a 5-character postcode and a 2-character borough code. The ZIP is kept only if it is five
    digits; an unknown borough code becomes NULL and the row stays.
    """
    date_text = control_trim(F.col("last_insp_dt"))
    status = control_trim(F.col("last_insp_stat"))
    postcode = control_trim(F.col("postcode"))
    code = control_trim(F.col("borough"))
    insp_date = parse_us_date(date_text)
    keep = (
        ~F.coalesce(F.col("alpha").startswith("alpha"), F.lit(False))
        & ~is_missing(F.col("remarks"))
        & (F.length(date_text) == 10) & insp_date.isNotNull()
        & (status.startswith("APP") | status.startswith("NOT"))
        & (F.length(postcode) == 5)
        & (F.length(code) == 2)
    )
    return F.coalesce(keep, F.lit(False)), [
        insp_date.alias("insp_date"),
        status.alias("status"),
        F.when(all_digits(postcode), postcode).alias("zipcode"),
        decode(code, INSPECTION_CODES).alias("borough"),
        F.year(insp_date).alias("year"),
    ]


def clean_inspections(raw: DataFrame) -> DataFrame:
    """Raw inspection accounts to the inspection table (see ``inspection_fields``)."""
    keep, columns = inspection_fields()
    return raw.filter(keep).select(*columns)


def clean_hydrants(raw: DataFrame) -> DataFrame:
    """Keep hydrant records with a location, a full source line and a borough digit 1-5.

    Returns the title-case borough and the point's longitude and latitude; a location
    that is not 'POINT (lon lat)' keeps the row with NULL coordinates.
    """
    digit = control_trim(F.col("boro"))
    lon, lat = parse_point(F.col("the_geom"))
    keep = (~is_missing(F.col("the_geom")) & ~is_missing(F.col("boro")) & ~is_missing(F.col("owner"))
            & digit.isin(*HYDRANT_DIGITS))
    return raw.filter(F.coalesce(keep, F.lit(False))).select(
        decode(digit, HYDRANT_DIGITS).alias("borough"), lon.alias("lon"), lat.alias("lat"))


def canonical_hydrant_borough(col):
    """Title-case hydrant borough to the canonical upper-case name."""
    return decode(col, TITLE_TO_CANONICAL)


def geocoded_fields(text: Column) -> tuple[Column, Column, Column]:
    """Whether a geocoded line can be read, the text before its point, and its ZIP.

    A line needs exactly one 'POINT' and at least three white-space separated tokens after it (the
    two coordinates and the ZIP).
    """
    tokens = F.filter(F.split(text, r"\s+"), lambda t: t != F.lit(""))
    point_at = F.array_position(tokens, "POINT")
    points = F.size(F.filter(tokens, lambda t: t == F.lit("POINT")))
    ok = F.coalesce((points == 1) & (F.size(tokens) - point_at >= 3), F.lit(False))
    return ok, F.when(point_at > 1, F.array_join(F.slice(tokens, 1, point_at - 1), " ")), F.try_element_at(tokens, (point_at + 3).cast("int"))


def finalize_geocoded_hydrants(lines: DataFrame, text: str = "value") -> DataFrame:
    """Hydrants table from already geocoded text lines '<Borough>\\tPOINT (lon lat) <zip>'.

    The title-case borough becomes its canonical name (NULL when unknown, the row kept); the ZIP is
    taken as written.
    """
    ok, borough, zipcode = geocoded_fields(F.col(text))
    return lines.filter(ok).select(canonical_hydrant_borough(borough).alias("borough"), zipcode.alias("zipcode"))
