"""Convert timestamps to UTC dates, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

SECONDS_PER_DAY = 24 * 60 * 60


def utc_day(timestamp_col: str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp_col: str) -> Column:
    """Return the start date (Monday) of the timestamp's week in UTC."""
    return trunc(utc_day(timestamp_col), "week")
