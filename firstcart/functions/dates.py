"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    floor,
    lit,
    trunc,
)

from firstcart.settings import RUN_HOUR

Day = date | Column


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _run_offset() -> Column:
    return expr(f"INTERVAL {RUN_HOUR} HOURS")


def to_calendar_date(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(time).cast("date")


def start_of_day(day: Day, days_before: int = 0) -> Column:
    """Return midnight at the start of ``day``, shifted back by ``days_before`` days."""
    return date_sub(lit(day), days_before).cast("timestamp_ntz")


def is_midnight(time: Column | str) -> Column:
    """Return whether ``time`` is exactly midnight."""
    return _to_column(time) == start_of_day(to_calendar_date(time))


def ceil_to_date(time: Column | str) -> Column:
    """Round ``time`` up to the first date that starts at or after it."""
    return date_add(
        to_calendar_date(_to_column(time) - expr("INTERVAL 1 MICROSECOND")), 1
    )


def calendar_days(time: Column | str, as_of: Day) -> Column:
    """Return the calendar days from ``time`` to ``as_of``, ignoring the time of day."""
    return datediff(lit(as_of), to_calendar_date(time))


def elapsed_days(time: Column | str, as_of: Day) -> Column:
    """Return the whole days from ``time`` to the start of ``as_of``, rounded down."""
    return datediff(lit(as_of), ceil_to_date(time))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((_to_column(end) - _to_column(start)).cast("decimal(18,6)")).cast(
        "bigint"
    )


def is_in_date_range(time: Column | str, start_date: date, end_date: date) -> Column:
    """Return whether ``time`` is in the inclusive date range. Supports predicate pushdown."""
    return (_to_column(time) >= start_of_day(start_date)) & (
        _to_column(time) < start_of_day(end_date, days_before=-1)
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(to_calendar_date(day), "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return trunc(to_calendar_date(day), "month")


def next_run_date(time: Column | str) -> Column:
    """Return the date of the first daily run that starts strictly after ``time``."""
    return date_add(to_calendar_date(_to_column(time) - _run_offset()), 1)


def enrollment_date(createdate: Column | str = "createdate") -> Column:
    """Return the day after sign-up, the only date on which the sign-up can be enrolled."""
    return date_add(to_calendar_date(createdate), 1)


def arrived_before_enrollment_run() -> Column:
    """Return whether a directory row was loaded before the run on its enrollment date started."""
    return next_run_date("loaded_at") <= enrollment_date()
