"""Timestamp arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.columns import ColumnOrName, as_column, floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NO_GRACE = timedelta(0)

# Matches yyyy-MM-ddTHH:mm from year 0001. The timestamp cast checks that the date exists.
_MINUTE_KEY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]\z"
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: ColumnOrName, duration: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def window_index(timestamp: ColumnOrName, size: timedelta) -> Column:
    """Return the index of the epoch-aligned window containing ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(size))


def window_start(timestamp: ColumnOrName, size: timedelta = MINUTE) -> Column:
    """Return the start of the epoch-aligned window containing ``timestamp``. The window end is exclusive."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(size)))
    )


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1000)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def local_date(timestamp: ColumnOrName, time_zone: str) -> Column:
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def minute_key(timestamp: ColumnOrName) -> Column:
    """Format ``timestamp`` in UTC as ``yyyy-MM-ddTHH:mm``, the key of a published bar."""
    hour, minute = (
        F.pmod(window_index(timestamp, unit), F.lit(modulus))
        for unit, modulus in ((HOUR, 24), (MINUTE, 60))
    )
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit("T"),
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"),
    )


def parse_minute_key(key: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm`` key as a UTC timestamp. Malformed keys and invalid dates yield null."""
    key = as_column(key)
    return F.when(
        key.rlike(_MINUTE_KEY), F.concat(key, F.lit(":00Z")).try_cast("timestamp")
    )


def ntz_to_utc(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    epoch_seconds = (as_column(timestamp) - F.expr(_NTZ_EPOCH)).cast("decimal(18,6)")
    return F.timestamp_seconds(epoch_seconds)


def utc_to_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_NTZ_EPOCH))
