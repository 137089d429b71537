"""Arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

Built-ins such as ``date_trunc`` and ``unix_micros`` convert through the session time zone, which
shifts timestamps in a daylight-saving gap. These functions are time zone independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.spec import CALENDAR_COLUMNS

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def epoch_micros(time_col: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    since_midnight = f"{time_col} - CAST(date({time_col}) AS TIMESTAMP_NTZ)"
    return F.expr(
        f"unix_date(date({time_col})) * {DAY}L + bigint(({since_midnight}) * {SECOND})"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``TIMESTAMP_NTZ``; the inverse of ``epoch_micros``."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    )


def add_micros(time_col: str, micros: int) -> Column:
    """Add ``micros`` microseconds to a wall-clock timestamp."""
    return F.expr(f"{time_col} + INTERVAL {micros} MICROSECONDS")


def period_number(micros: Column, period_micros: int) -> Column:
    """Return the index of the epoch-aligned, fixed-length period that contains ``micros``."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def elapsed_time(start_col: str, end_col: str, unit: int) -> Column:
    """Return the fractional duration from ``start_col`` to ``end_col``, measured in ``unit``."""
    return (epoch_micros(end_col) - epoch_micros(start_col)) / unit


def calendar_fields(time_col: str) -> dict[str, Column]:
    """Extract the hour (0 to 23), day of the week (Monday is 0) and month (1 to 12)."""
    return dict(
        zip(
            CALENDAR_COLUMNS, (F.hour(time_col), F.weekday(time_col), F.month(time_col))
        )
    )
