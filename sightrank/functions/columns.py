"""Reusable column expressions: orders, time buckets, verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import CAMERA_ID, DETECTED_AT, ITEM, LOCATION_ID

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Millisecond epoch values Spark can represent as dates and timestamps:
# 0001-01-01 (inclusive) to 10000-01-01 (exclusive), UTC.
MIN_REPRESENTABLE_MS = -62_135_596_800_000
MAX_REPRESENTABLE_MS = 253_402_300_800_000

# The verdicts an analyst can give, in their normalized spelling.
VERDICTS = ("confirmed", "false_alarm", "wrong_item")


def survivor_order() -> list[Column]:
    """Order that picks the surviving row among repeats of one detection.

    Strings compare by their UTF-8 bytes, which is Spark's default collation.
    """
    return [F.col(DETECTED_AT).asc(), F.col(CAMERA_ID).asc(), F.col(ITEM).asc()]


def frequency_order(count_col: str = "detection_count", *ties: str) -> list[Column]:
    """Most frequent first, then the tie-breaking columns ascending."""
    return [F.col(count_col).desc()] + [F.col(c).asc() for c in ties]


def pair_order(count_col: str = "detection_count") -> list[Column]:
    """Total order of (location, item) pairs used by the global rankings."""
    return frequency_order(count_col, LOCATION_ID, ITEM)


def representable(c: Column) -> Column:
    """Whether a millisecond epoch value falls within Spark's date and timestamp range."""
    return (c >= F.lit(MIN_REPRESENTABLE_MS)) & (c < F.lit(MAX_REPRESENTABLE_MS))


def ms_to_day(col: str | Column) -> Column:
    """UTC calendar day of a millisecond epoch value, independent of session time zone.

    Values outside years 1 to 9999 have no date and give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(representable(c), F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).cast("int")))


def ms_to_hour_start(col: str | Column) -> Column:
    """Start of the UTC hour holding a millisecond epoch value, as a timestamp (null out of range)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(representable(c), F.timestamp_millis(c - F.pmod(c, F.lit(MS_PER_HOUR))))


def normalized_verdict(col: str | Column = "verdict") -> Column:
    """Verdict trimmed of white space and lower-cased; null unless it is a known verdict."""
    c = F.col(col) if isinstance(col, str) else col
    v = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(v.isin(*VERDICTS), v)


def null_fields(columns: list[str]) -> Column:
    """Array of the names of the given columns that are null in the row."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )


def all_present(columns: list[str]) -> Column:
    """True when none of the given columns is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
