"""Property checks of the time expressions against Python's datetime on random inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinderlake.functions.datetime import parse_us_timestamp, round_to_hour
from cinderlake.functions.text import normalize_address

times = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
    lambda t: t.replace(microsecond=0))


def _us_text(t: dt.datetime, padded: bool) -> str:
    hour = t.hour % 12 or 12
    marker = "AM" if t.hour < 12 else "PM"
    if padded:
        return f"{t.month:02d}/{t.day:02d}/{t.year} {hour:02d}:{t.minute:02d}:{t.second:02d} {marker}"
    return f"{t.month}/{t.day}/{t.year} {hour}:{t.minute:02d}:{t.second:02d} {marker}"


def _rounded(t: dt.datetime) -> dt.datetime:
    base = t.replace(minute=0, second=0)
    return base + dt.timedelta(hours=1) if t.minute >= 30 else base


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(times, st.booleans()), min_size=1, max_size=60))
def test_parse_and_round_agree_with_python(spark, cases):
    df = spark.createDataFrame([(_us_text(t, p),) for t, p in cases], "v string")
    parsed = parse_us_timestamp(F.col("v"))
    got = [tuple(r) for r in df.select(parsed, round_to_hour(parsed)).collect()]
    assert got == [(t, _rounded(t)) for t, _ in cases]


words = st.sampled_from(["Street", "AVENUE", "av.", "Court", "COURTLANDT", "CT.", "Oak", "&", "5", "Plaza", "rd."])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(words, min_size=1, max_size=6).map(lambda ws: "  ".join(ws) + " "), min_size=1, max_size=30))
def test_address_normalization_is_idempotent(spark, addresses):
    df = spark.createDataFrame([(a,) for a in addresses], "v string")
    once = df.select(normalize_address(F.col("v")).alias("v"))
    twice = once.select(normalize_address(F.col("v")).alias("v"))
    assert [r.v for r in once.collect()] == [r.v for r in twice.collect()]
