"""Edge cases of the column expressions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cinderlake.functions.bands import precipitation_band, temperature_band, windspeed_band
from cinderlake.functions.census import census_number, integer_cell, share_to_count, zip_from_label
from cinderlake.functions.datetime import in_years, parse_iso_minute, parse_us_date, parse_us_timestamp, round_to_hour
from cinderlake.functions.geo import parse_point
from cinderlake.functions.places import zip_to_borough
from cinderlake.functions.text import control_trim, normalize_address


def _one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_us_timestamp_padded_unpadded_and_invalid(spark):
    got = _one_col(spark, [
        "12/31/2019 11:30:00 PM", "3/5/2019 1:02:03 PM", "03/13/2011 02:30:00 AM",  # last one: a DST-gap hour
        "02/30/2020 01:00:00 PM", "2019-03-05T13:02:03", "garbage", "", None,
        "01/01/2020 12:00:00 AM", "01/01/2020 12:00:00 PM", "01/01/2020 13:00:00 PM", "01/01/2020 11:59:60 AM",
    ], parse_us_timestamp)
    assert got == [
        dt.datetime(2019, 12, 31, 23, 30), dt.datetime(2019, 3, 5, 13, 2, 3), dt.datetime(2011, 3, 13, 2, 30),
        None, None, None, None, None,
        dt.datetime(2020, 1, 1, 0, 0), dt.datetime(2020, 1, 1, 12, 0), None, None,
    ]


def test_round_to_hour_boundaries(spark):
    df = spark.createDataFrame([(s,) for s in ["12/31/2019 11:30:00 PM", "12/31/2019 11:29:59 PM",
                                               "06/01/2019 10:00:00 AM"]], "v string")
    got = [r[0] for r in df.select(round_to_hour(parse_us_timestamp(F.col("v")))).collect()]
    assert got == [dt.datetime(2020, 1, 1, 0, 0), dt.datetime(2019, 12, 31, 23, 0), dt.datetime(2019, 6, 1, 10, 0)]


def test_iso_minute_must_format_back(spark):
    got = _one_col(spark, ["2011-03-13T02:00", "2011-01-01T24:00", "2011-01-01T01:00:00", "time",
                           " 2011-01-01T01:00", "2011-1-01T01:00", "2012-02-29T23:59"], parse_iso_minute)
    assert got == [dt.datetime(2011, 3, 13, 2, 0), None, None, None, None, None, dt.datetime(2012, 2, 29, 23, 59)]


def test_us_date(spark):
    got = _one_col(spark, ["03/15/2018", "02/30/2016", "13/45/2018", "3/15/2018", "2018-03-15", None], parse_us_date)
    assert got == [dt.date(2018, 3, 15), None, None, None, None, None]


def test_in_years_is_inclusive(spark):
    df = spark.createDataFrame([(dt.datetime(2010, 12, 31, 23, 59),), (dt.datetime(2011, 1, 1),),
                                (dt.datetime(2020, 12, 31, 23, 59, 59),), (dt.datetime(2021, 1, 1),), (None,)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(in_years(F.col("t"), 2011, 2020)).collect()] == [False, True, True, False, None]


def test_control_trim_strips_tabs_and_controls(spark):
    assert _one_col(spark, ["\t MN \u0001", "  ", None, "a b"], control_trim) == ["MN", "", None, "a b"]


def test_normalize_address_whole_tokens(spark):
    got = _one_col(spark, ["Oak Street & 5 Av.", "  COURTLANDT   court ", "CTR CT. rd.", "", "Main Avenue"],
                   normalize_address)
    assert got == ["OAK ST & 5 AVE", "COURTLANDT CT", "CTR CT RD", "", "MAIN AVE"]


def test_zip_to_borough_ranges(spark):
    got = _one_col(spark, ["10001", "10282", "10283", "10301", "10314", "10451", "10475", "11201", "11256",
                           "11257", "07030", "1000A", None], zip_to_borough)
    assert got == ["MANHATTAN", "MANHATTAN", "QUEENS", "RICHMOND / STATEN ISLAND", "RICHMOND / STATEN ISLAND",
                   "BRONX", "BRONX", "BROOKLYN", "BROOKLYN", "QUEENS", "QUEENS", None, None]


def test_bands_first_match_and_fall_through(spark):
    assert _one_col(spark, [-0.1, 0.0, 15.0, 15.1, 30.0, 30.1, None], temperature_band, "double") == \
        ["<0", "0-15", "0-15", "15-30", "15-30", "30+", "30+"]
    assert _one_col(spark, [0.0, 0.05, 0.1, 0.9, 0.95, 1.0, 10.0, 10.1], precipitation_band, "double") == \
        ["No rain", "Heavy Showers", "Light Showers", "Light Showers", "Heavy Showers", "Moderate Showers",
         "Moderate Showers", "Heavy Showers"]
    assert _one_col(spark, [-1.0, 0.0, 10.0, 10.5, 40.0, 40.5], windspeed_band, "double") == \
        ["40+", "<10", "<10", "10-20", "30-40", "40+"]


def test_census_cells(spark):
    assert _one_col(spark, ["N", "-", "**", "123.5", "+/-1.2"],
                    lambda c: census_number(c, ("N", "-"))) == [0.0, 0.0, None, 123.5, None]
    assert _one_col(spark, ['"250,000+"', "(X)"],
                    lambda c: census_number(c, ("(X)",), ('"250,000+"', 250000.0))) == [250000.0, 0.0]
    assert _one_col(spark, ["12", "12.0", "-", " 7"], integer_cell) == [12, None, None, 7]
    assert _one_col(spark, ["ZCTA5 10001", "ZCTA5", "ZCTA5 ", None], zip_from_label) == ["10001", None, None, None]


def test_share_to_count_is_exact(spark):
    df = spark.createDataFrame([(Decimal("7.8"), 28001), (Decimal("33.3"), 3), (Decimal("0.1"), None)],
                               "p decimal(20,6), base int")
    got = [r[0] for r in df.select(share_to_count(F.col("p"), F.col("base"))).collect()]
    assert got == [2184, 0, None]  # 7.8% of 28001 = 2184.078; 33.3% of 3 = 0.999


def test_parse_point(spark):
    df = spark.createDataFrame([(s,) for s in ["POINT (-73.99 40.75)", " POINT (-73.99 40.75)\t", "POINT EMPTY",
                                               "POINT (-73.99)", "", None, "POINT (a b)"]], "g string")
    lon, lat = parse_point(F.col("g"))
    assert [tuple(r) for r in df.select(lon, lat).collect()] == [
        (-73.99, 40.75), (-73.99, 40.75), (None, None), (None, None), (None, None), (None, None), (None, None)]
