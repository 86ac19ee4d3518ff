"""Date and time arithmetic that is independent of the session and system time zones.

Spark's ``to_date`` and ``date_format`` follow ``spark.sql.session.timeZone``, so the same sale
could get different dates on different clusters. These helpers use epoch time instead.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEKDAYS = range(7)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def duration_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return duration_micros((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - _EPOCH)


def from_epoch_micros(value: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=value)


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal that supports Parquet predicate pushdown."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def midnight_literal(day: date) -> Column:
    """Return midnight UTC at the start of ``day`` as a timestamp literal."""
    return timestamp_literal(datetime(day.year, day.month, day.day))


def within_days(
    time: Column | str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether ``time`` is in the inclusive UTC date range. None means unbounded."""
    time = F.col(time) if isinstance(time, str) else time
    start_condition = (
        time >= midnight_literal(start_date) if start_date else F.lit(True)
    )
    return start_condition & (
        time < midnight_literal(end_date + DAY) if end_date else F.lit(True)
    )


def bucket_number(time: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of length ``width`` containing ``time``."""
    return floor_div(F.unix_micros(time), duration_micros(width))


def bucket_start(time: Column | str, width: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``width``, such as the UTC hour or day."""
    return F.timestamp_micros(bucket_number(time, width) * duration_micros(width))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(bucket_number(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(time), "month")


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * duration_micros(DAY))


def day_label(time: Column | str) -> Column:
    """Format a timestamp's UTC date as ``yyyy-MM-dd``."""
    return utc_day(time).cast("string")


def utc_clock(time: Column | str) -> Column:
    """Convert ``time`` to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch)


def second_label(time: Column | str) -> Column:
    """Format a timestamp as UTC ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return utc_clock(bucket_start(time, timedelta(seconds=1))).cast("string")


def local_day(time: Column | str, tz: str) -> Column:
    """Return a timestamp's date in ``tz``, an offset such as ``+07:00`` or a region ID."""
    return utc_day(F.from_utc_timestamp(time, tz))
