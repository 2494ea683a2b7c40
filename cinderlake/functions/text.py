"""Text expressions: trimming, emptiness tests and address normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing characters from U+0000 to U+0020 (spaces, tabs, controls),
# the set a Java-style trim removes. Spark's own trim strips only spaces.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Road words and their abbreviations, applied to whole upper-case address tokens.
ROAD_WORDS = {
    "STREET": "ST",
    "AVENUE": "AVE", "AV": "AVE", "AV.": "AVE",
    "ROAD": "RD", "RD.": "RD",
    "LANE": "LN",
    "DRIVE": "DR",
    "BOULEVARD": "BLVD",
    "PLACE": "PL",
    "SQUARE": "SQ", "SQ.": "SQ",
    "TURNPIKE": "TPKE",
    "HIGHWAY": "HWY",
    "PARKWAY": "PKWY",
    "EXPRESSWAY": "EXPY",
    "PLAZA": "PZ",
    "COURT": "CT", "CT.": "CT",
}


def control_trim(col: Column) -> Column:
    """Strip leading and trailing characters up to U+0020; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_CONTROLS, "")


def is_missing(col: Column, null_words: bool = False) -> Column:
    """True when a text value is NULL or empty (and, optionally, the word 'null' in any case)."""
    test = col.isNull() | (col == F.lit(""))
    if null_words:
        test = test | (F.lower(col) == F.lit("null"))
    return test


def all_digits(col: Column) -> Column:
    """True when a text value is one or more ASCII digits and nothing else."""
    return F.coalesce(col.rlike(r"^[0-9]+\z"), F.lit(False))


def five_digits(col: Column) -> Column:
    """True when a text value is exactly five ASCII digits."""
    return F.coalesce(col.rlike(r"^[0-9]{5}\z"), F.lit(False))


def any_contains(cols: list[Column], needle: str) -> Column:
    """True when any of the text columns holds ``needle`` as a substring (NULLs ignored)."""
    return F.coalesce(F.concat_ws("\n", *cols).contains(needle), F.lit(False))


def normalize_address(col: Column, abbreviations: dict[str, str] | None = None) -> Column:
    """Upper-case an address, abbreviate whole road-word tokens and rejoin with single spaces.

    Tokens are the runs between white space, so 'COURTLANDT' is left alone while
    'Court' becomes 'CT'. Padding and repeated spaces disappear.
    """
    words = ROAD_WORDS if abbreviations is None else abbreviations
    mapping = F.create_map(*[F.lit(x) for kv in words.items() for x in kv])
    tokens = F.filter(F.split(F.upper(col), r"\s+"), lambda t: t != F.lit(""))
    return F.array_join(
        F.transform(tokens, lambda t: F.coalesce(F.try_element_at(mapping, t), t)), " ")
