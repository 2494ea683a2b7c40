"""Date and time expressions.

All timestamps are wall-clock ``timestamp_ntz`` values read by ``to_timestamp_ntz``,
so results never depend on the session time zone (a zoned parser would move times
that fall into a daylight-saving gap). Validity checks work on the text or on the
zone-free value, never on a zoned rendering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_TIMESTAMP_FORMAT = "M/d/yyyy h:m:s a"
ISO_MINUTE_FORMAT = "yyyy-MM-dd'T'HH:mm"
US_DATE_FORMAT = "MM/dd/yyyy"
_US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_ISO_MINUTE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
# English month names, January to December.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
               "October", "November", "December")


def parse_ntz(col: Column, fmt: str) -> Column:
    """Parse text with a datetime pattern into ``timestamp_ntz``; NULL when it does not parse.

    ``to_timestamp_ntz`` reads the wall clock without any time zone but raises on bad
    input under ANSI mode, so it only runs on text that ``try_to_timestamp`` accepts
    with the same pattern. Both are single formatter calls that stay in generated
    code, so the expression stays cheap even where the optimizer copies it into a
    pushed-down filter.
    """
    return F.when(F.try_to_timestamp(col, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(col, F.lit(fmt)))


def parse_us_timestamp(col: Column) -> Column:
    """Parse 'M/d/yyyy h:m:s AM' text, padded or not, into ``timestamp_ntz``.

    Hours run 1-12 with an AM/PM marker. Anything else, including impossible dates
    such as 30 February, gives NULL.
    """
    return parse_ntz(col, US_TIMESTAMP_FORMAT)


def parse_iso_minute(col: Column) -> Column:
    """Parse strict 'yyyy-MM-ddTHH:mm' text into ``timestamp_ntz``.

    Only text that formats back to itself passes: hour 24, seconds, padding or
    words give NULL. The exact shape is checked on the text, since formatting a
    ``timestamp_ntz`` goes through the session time zone.
    """
    ok = F.coalesce(col.rlike(_ISO_MINUTE), F.lit(False))
    return F.when(ok, parse_ntz(col, ISO_MINUTE_FORMAT))


def parse_us_date(col: Column) -> Column:
    """Parse strict 'MM/dd/yyyy' text into a date; invalid calendar dates give NULL."""
    ok = F.coalesce(col.rlike(_US_DATE), F.lit(False))
    return F.when(ok, F.try_to_date(col, US_DATE_FORMAT))


def month_name(ts: Column) -> Column:
    """English month name of a date or wall-clock time, independent of the session zone."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(ts))


def round_to_hour(ts: Column) -> Column:
    """Round a wall-clock time to the nearest hour; minute 30 and later round up.

    Seconds do not matter. The result can move into the next day or year.
    """
    shifted = ts + F.expr("INTERVAL 30 MINUTES")
    return F.make_timestamp_ntz(F.year(shifted), F.month(shifted), F.dayofmonth(shifted),
                                F.hour(shifted), F.lit(0), F.lit(0))


def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def in_years(ts: Column, first: int, last: int) -> Column:
    """True when ``ts`` falls in calendar years ``first`` to ``last`` inclusive.

    Written as a half-open timestamp range rather than ``year(ts) BETWEEN``, so the
    bound can reach a Parquet scan of a stored table.
    """
    return (ts >= year_start(first)) & (ts < year_start(last + 1))
