"""Date and ``timestamp_ntz`` helpers, all independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
RUN_TIME = time(9, 11)


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if start > end:
        raise ValueError(f"the range from {start} to {end} runs backwards")
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def day_ranges(days: Collection[date]) -> list[tuple[date, date]]:
    """Group consecutive dates into inclusive ``(start, end)`` ranges."""
    days = set(days)
    starts, ends = (
        sorted(day for day in days if day + step not in days) for step in (-DAY, DAY)
    )
    return list(zip(starts, ends))


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def midnight(day: date) -> Column:
    """Return the timestamp at the start of the given day."""
    return timestamp_literal(datetime.combine(day, time.min))


def day_of(timestamp: Column | str = "event_time") -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(timestamp)


def week_of(timestamp: Column | str = "event_time") -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return F.trunc(day_of(timestamp), "week")


def start_of_hour(timestamp: Column | str = "event_time") -> Column:
    """Truncate a timestamp to the hour, avoiding the time zone conversion in ``date_trunc``."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def time_slot(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from year 1."""
    micros = (elapsed_seconds(midnight(date.min), timestamp) * 1_000_000).cast("bigint")
    return F.call_function("div", micros, F.lit(width // timedelta(microseconds=1)))


def first_run_date(arrival_time: Column, run_time: time = RUN_TIME) -> Column:
    """Return the date of the first daily run starting at or after ``arrival_time``."""
    run_offset = datetime.combine(date.min, run_time) - datetime.min
    return F.date_add(
        day_of(arrival_time - F.lit(run_offset + timedelta(microseconds=1))), 1
    )


def extract_date_from_name(name: Column | str) -> Column:
    """Parse the first ``YYYY-MM-DD`` in a name, returning null if it is missing or invalid."""
    date_str = F.regexp_extract(name, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return F.when(~date_str.startswith("0000"), date_str.try_cast("date"))
