"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, unix_seconds

from talkshelf.functions.expressions import ColumnOrName

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(iso_date: str) -> Column:
    """Return the timestamp of midnight UTC on an ISO date such as ``2025-04-01``."""
    return lit(f"{iso_date}T00:00:00Z").cast("timestamp")


def epoch_minute(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return floor(unix_seconds(timestamp) / 60)
