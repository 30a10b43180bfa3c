"""Hour starts and time labels, without time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(day: Column | str, hour: Column | str) -> Column:
    """Start of a report hour: ``day + (hour - 1)`` hours, as TIMESTAMP_NTZ.

    Hour 1 starts at 00:00 and hour 24 at 23:00; hours are not range-checked,
    so hour 25 is 00:00 of the next day and hour 0 is 23:00 of the day before.
    The value never passes through a zoned timestamp, so the session time
    zone does not change it. NULL when the day or hour is NULL.
    """
    day = F.col(day) if isinstance(day, str) else day
    hour = F.col(hour) if isinstance(hour, str) else hour
    return F.timestamp_add("HOUR", hour - F.lit(1), day.cast("timestamp_ntz"))


def utc_clock(instant: Column) -> Column:
    """An instant as zone-free UTC time, whatever the session's time zone."""
    seconds = (F.unix_micros(instant).cast("decimal(18,0)") / 1000000).cast("decimal(18,6)")
    none = F.lit(0)
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(none, none, none, seconds))


def freshness_label(ts: Column | str) -> Column:
    """Text such as 'March 08, 2026 at 02:00' for a TIMESTAMP_NTZ value.

    The date part is formatted from the date and the clock from ``hour`` and
    ``minute`` of the stored value, so hours that daylight saving skips in the
    session zone still print as stored.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts.isNotNull(), F.format_string(
        "%s at %02d:%02d", F.date_format(F.to_date(ts), "MMMM dd, yyyy"),
        F.hour(ts), F.minute(ts)))


# Hour start for DuckDB, used by the SQL statements that check the operators.
HOUR_START_SQL = "(CAST(day AS TIMESTAMP) + to_hours(CAST(hour AS BIGINT) - 1))"
