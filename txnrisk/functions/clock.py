"""UTC date and time arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.numbers import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the Unix epoch, of the period containing a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(index: Column | str, period_seconds: int) -> Column:
    """Return the start timestamp of a period, given its ``period_index``."""
    return F.timestamp_seconds(as_column(index).cast("bigint") * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))
