"""Convert epoch seconds to local time in a given time zone, ignoring the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column

# Spark timestamps are 64-bit microsecond counts, which overflow slightly above this many seconds.
_MAX_EPOCH_SECONDS = 9_000_000_000_000
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def local_timestamp(seconds: ColumnOrName, tz: str = "UTC") -> Column:
    """Return the local time in ``tz`` as ``timestamp_ntz``, or null if out of range."""
    seconds = as_column(seconds)
    timestamp = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    if tz != "UTC":
        timestamp = F.convert_timezone(F.lit("UTC"), F.lit(tz), timestamp)
    return F.when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), timestamp)


def local_date(seconds: ColumnOrName, tz: str = "UTC") -> Column:
    """Return the calendar date in ``tz``."""
    return local_timestamp(seconds, tz).cast("date")


def format_epoch(seconds: ColumnOrName, tz: str = "UTC") -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in ``tz``."""
    return local_timestamp(seconds, tz).cast("string")


def day_and_hour(seconds: ColumnOrName, tz: str = "UTC") -> dict[str, Column]:
    """Return ``day`` (of month) and ``hour`` expressions in ``tz`` for ``withColumns``."""
    if tz != "UTC":
        timestamp = local_timestamp(seconds, tz)
        return {"day": F.dayofmonth(timestamp), "hour": F.hour(timestamp)}
    # UTC days have a fixed length, and division is much cheaper than building a timestamp.
    seconds = as_column(seconds)
    epoch = F.when(
        seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds.cast("bigint")
    )
    date = F.date_from_unix_date(F.floor(epoch / _SECONDS_PER_DAY).cast("int"))
    return {
        "day": F.dayofmonth(date),
        "hour": (F.pmod(epoch, _SECONDS_PER_DAY) / _SECONDS_PER_HOUR).cast("int"),
    }
