"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone.

`date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap, so the library uses these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.numbers import as_column
from flowsieve.settings import LoadClock


def time_literal(text: str) -> Column:
    """Build a timestamp literal from `YYYY-MM-DD` or `YYYY-MM-DD HH:MM:SS`."""
    return F.lit(text).cast("timestamp_ntz")


def seconds(num_seconds: int) -> Column:
    """Build an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL {num_seconds:d} SECONDS")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including fractional seconds."""
    elapsed = (as_column(end) - as_column(start)).cast("interval second")
    return elapsed.cast("decimal(18, 6)").cast("double")


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def floor_time(timestamp: Column | str, step_seconds: int) -> Column:
    """Return the start of the tumbling window that contains the timestamp.

    Spark allows only one such expression per projection and drops rows with a null timestamp.
    """
    return F.window(timestamp, f"{step_seconds} seconds")["start"]


def epoch_hour(timestamp: Column | str, step_hours: int = 1) -> Column:
    """Return whole hours since the Unix epoch, rounded down to a multiple of `step_hours`."""
    hours = F.unix_date(date_of(timestamp)).cast("long") * 24 + F.hour(timestamp)
    return F.floor(hours / step_hours) * step_hours


def synthetic_timestamp(row_id: Column | str, clock: LoadClock) -> Column:
    """Derive a timestamp from a 1-based row id using the load clock."""
    elapsed = (as_column(row_id) - 1) * clock.step_seconds
    return F.timestamp_add("SECOND", elapsed, time_literal(clock.first_time))


def explode_report_periods(timestamp: Column | str) -> Column:
    """Explode each row into two report periods: its date as `YYYY-MM-DD`, and 'all'."""
    return F.explode(F.array(date_of(timestamp).cast("string"), F.lit("all")))
