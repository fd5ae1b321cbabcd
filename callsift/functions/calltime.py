"""Time expressions for call records.

All of them stay in TIMESTAMP_NTZ, so no result depends on the session time
zone: raw text is parsed as a UTC wall clock and shifted by a fixed offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift import schema


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_raw_time(text: Column | str) -> Column:
    """Strict parse of 'yyyy-MM-ddTHH:mm:ss'; NULL for any other shape or an impossible time."""
    text = _col(text)
    return F.when(text.rlike(schema.RAW_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def shift_seconds(ts: Column | str, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), _col(ts))


def to_local(utc_ts: Column | str) -> Column:
    """UTC wall clock to local wall clock at the fixed offset."""
    return shift_seconds(utc_ts, schema.LOCAL_OFFSET_SECONDS)


def to_utc(local_ts: Column | str) -> Column:
    """Local wall clock back to the UTC wall clock."""
    return shift_seconds(local_ts, -schema.LOCAL_OFFSET_SECONDS)


def hour_start(ts: Column | str) -> Column:
    """The full hour a TIMESTAMP_NTZ lies in, independent of the session zone."""
    return F.concat(F.substring(_col(ts).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end minus start in (fractional) seconds, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(1e6)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """end minus start in whole seconds, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def is_weekend_date(d: Column | str) -> Column:
    """Saturday or Sunday (weekday() numbers Monday 0 to Sunday 6)."""
    return F.weekday(_col(d)) >= 5


def iso_weekday(d: Column | str) -> Column:
    """ISO day of week, 1 for Monday to 7 for Sunday."""
    return F.weekday(_col(d)) + 1


def duration_bucket(seconds: Column | str, short_below: int = schema.SHORT_BELOW, medium_upto: int = schema.MEDIUM_UPTO) -> Column:
    """short below `short_below`, medium up to `medium_upto` inclusive, long above."""
    s = _col(seconds)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < short_below, F.lit("short"))
        .when(s <= medium_upto, F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def utc_wallclock(instant: Column | str) -> Column:
    """A TIMESTAMP (instant) as its UTC wall clock in TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(instant: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wallclock(instant))


def format_local_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss+05:30' for a local wall-clock time (no session zone involved)."""
    ts = _col(ts)
    # Casting TIMESTAMP_NTZ to string gives 'yyyy-MM-dd HH:mm:ss' plus a fraction only when non-zero.
    return F.concat(F.substring(ts.cast("string"), 1, 19), F.lit(schema.LOCAL_OFFSET))


def format_ntz_seconds(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a TIMESTAMP_NTZ."""
    return F.substring(_col(ts).cast("string"), 1, 19)
