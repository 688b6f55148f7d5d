"""Business date and time helpers. Timestamps are timezone-naive, and results ignore the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_sub,
    lit,
    struct,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
)

# The marketplaces define business days in Moscow time.
BUSINESS_UTC_OFFSET = timedelta(hours=3)

# Date formats used by the marketplace APIs and seller portals.
API_DATE_FORMAT = "yyyy-MM-dd"
SELLER_PORTAL_DATE_FORMAT = "dd.MM.yyyy"


def to_business_time(
    utc_timestamp: Column, utc_offset: timedelta = BUSINESS_UTC_OFFSET
) -> Column:
    return utc_timestamp + lit(utc_offset)


def to_business_date(
    utc_timestamp: Column,
    days_back: int = 0,
    utc_offset: timedelta = BUSINESS_UTC_OFFSET,
) -> Column:
    """Return the business date of a UTC timestamp, minus ``days_back`` days."""
    return date_sub(to_date(to_business_time(utc_timestamp, utc_offset)), days_back)


def truncate_time(timestamp: Column, unit: str) -> Column:
    """Truncate to 'hour', 'minute' or 'second'. Avoids ``date_trunc``, which uses the session time zone."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return midnight + (timestamp - midnight).cast(f"interval {unit}").cast(
        "bigint"
    ).cast(f"interval {unit}")


def microseconds_between(start: Column, end: Column) -> Column:
    return ((end - start.cast("timestamp_ntz")).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC and return the ``timestamp`` type that watermarks require."""
    return timestamp_micros(microseconds_between(lit("1970-01-01"), timestamp))


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``. Inverse of ``to_utc_instant``."""
    return lit("1970-01-01").cast("timestamp_ntz") + unix_micros(instant) * timedelta(
        microseconds=1
    )


def week_start(day: Column | str) -> Column:
    return trunc(day, "week")


def calendar_periods(day: Column) -> Column:
    """Return the day, week and month containing a date as an array of ``(grain, period_start)`` structs."""
    period_starts = {"day": day, "week": week_start(day), "month": trunc(day, "month")}
    return array(
        *(
            struct(lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in period_starts.items()
        )
    )
