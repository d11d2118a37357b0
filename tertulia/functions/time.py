"""Hour and day of an instant in a named zone, independent of the session zone.

Spark renders timestamps in the session zone, so ``hour(from_utc_timestamp(...))``
shifts twice when the session is not UTC.  These helpers shift the instant to
wall-clock time in ``tz`` and then read the fields from epoch arithmetic,
which no session setting touches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _wall_micros(ts: Column, tz: str) -> Column:
    shifted = ts if tz.upper() == "UTC" else F.from_utc_timestamp(ts, tz)
    return F.unix_micros(shifted)


def hour_in_zone(ts: Column, tz: str = "UTC") -> Column:
    """Hour of day, 0 to 23, as an int."""
    return F.pmod(F.floor(_wall_micros(ts, tz) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def date_in_zone(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date as a DateType."""
    return F.date_from_unix_date(F.floor(_wall_micros(ts, tz) / MICROS_PER_DAY).cast("int"))


def day_label(ts: Column, tz: str = "UTC") -> Column:
    """Calendar day written as ``MM-dd-yy``."""
    return F.date_format(date_in_zone(ts, tz), "MM-dd-yy")
