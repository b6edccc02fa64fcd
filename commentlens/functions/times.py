"""UTC calendar keys that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    expr,
    floor,
    trunc,
    unix_seconds,
)

from commentlens.functions.literals import sql_string

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
RFC_3339 = rf"\A\d{{4}}-\d\d-\d\d[Tt]{_HOUR_MINUTE}:(?:[0-5]\d|60)(?:\.\d+)?(?:[Zz]|[+-]{_HOUR_MINUTE})\z"

_MINUTES_PER_DAY = 24 * 60
_SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(time: str) -> Column:
    """Parse the RFC 3339 string column ``time`` to a UTC date. Invalid dates and other formats yield null."""

    def minutes_sql(position: int) -> str:
        return f"(int(substr({time}, {position}, 2)) * 60 + int(substr({time}, {position + 3}, 2)))"

    offset = f"CASE substr({time}, -6, 1) WHEN '+' THEN {minutes_sql(-5)} WHEN '-' THEN -{minutes_sql(-5)} ELSE 0 END"
    day_delta = f"int(floor(({minutes_sql(12)} - {offset}) / {_MINUTES_PER_DAY}))"
    date = f"date_add(try_cast(left({time}, 10) AS date), {day_delta})"
    return expr(f"if({time} RLIKE {sql_string(RFC_3339)}, {date}, NULL)")


def timestamp_to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def year_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def utc_month_start(time: str) -> Column:
    """Return the first day of the UTC month of an RFC 3339 timestamp, or null if it is invalid."""
    return trunc(utc_date(time), "month")


def utc_week_start(time: str) -> Column:
    """Return the Monday on or before the UTC date of an RFC 3339 timestamp, or null if it is invalid."""
    return trunc(utc_date(time), "week")
