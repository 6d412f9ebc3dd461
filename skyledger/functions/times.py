"""Date and time expressions for flights.

Instants are epoch minutes: whole minutes since 1970-01-01 00:00 UTC, as 64-bit integers. Arithmetic
on them is exact and independent of the session time zone; use ``to_timestamp`` for output.
Expressions return null when a required input is null or invalid, and never raise in ANSI mode.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR

_DAYS_IN_MONTH = """
    CASE WHEN month IN (1, 3, 5, 7, 8, 10, 12) THEN 31
         WHEN month IN (4, 6, 9, 11) THEN 30
         WHEN month = 2 THEN IF(year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0), 29, 28)
    END"""


def event_date() -> Column:
    """Build a date from ``year``, ``month`` and ``day``, for years 1 to 9999."""
    is_valid = f"year >= 1 AND year <= 9999 AND day >= 1 AND day <= {_DAYS_IN_MONTH}"
    return F.expr(f"make_date(year, month, IF({is_valid}, day, NULL))")


def date_literal(day: date) -> Column:
    """Build a date literal that is interpreted consistently for any time zone and year."""
    return F.expr(f"DATE '{day.isoformat()}'")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; null for any other string."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def hhmm_to_minutes(col_name: str) -> Column:
    """Convert an ``hhmm`` column to minutes since midnight; 2400 means the end of the day."""
    is_valid = f"{col_name} >= 0 AND {col_name} <= 2400 AND {col_name} % 100 < 60"
    return F.expr(f"IF({is_valid}, {col_name} DIV 100 * 60 + {col_name} % 100, NULL)")


def planned_departure() -> Column:
    """Return ``event_date`` plus the ``scheduled_departure`` time of day, in epoch minutes."""
    midnight = F.expr(f"BIGINT(unix_date(event_date)) * {MINUTES_PER_DAY}")
    return midnight + hhmm_to_minutes("scheduled_departure")


def planned_arrival() -> Column:
    """Return the planned departure plus ``scheduled_time``."""
    return planned_departure() + F.col("scheduled_time")


def actual_departure() -> Column:
    """Return the planned departure plus ``departure_delay``."""
    return planned_departure() + F.col("departure_delay")


def actual_arrival() -> Column:
    """Return the planned arrival plus ``arrival_delay``."""
    return planned_arrival() + F.col("arrival_delay")


def period_index(time_col: str, period_length: int) -> Column:
    """Return the index of the fixed-length period that contains a time value."""
    return F.expr(f"floor({time_col} / {period_length})")


def to_timestamp(minute_col: str) -> Column:
    """Convert epoch minutes to a timestamp."""
    return F.expr(f"timestamp_seconds({minute_col} * 60)")


def to_date(minute_col: str) -> Column:
    """Convert epoch minutes to a UTC date."""
    return F.expr(f"date_from_unix_date(INT(floor({minute_col} / {MINUTES_PER_DAY})))")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(INT(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday of a date (Monday = 1, Sunday = 7)."""
    return F.weekday(date_col) + 1
