"""Wall-clock arithmetic that is independent of the session time zone.

Business timestamps are ``timestamp_ntz`` values in Oslo local time, and arithmetic on them ignores
daylight saving time (DST). ``date_trunc``, ``date_format`` and ``timestampdiff`` convert such
values through the session time zone and shift those in a DST gap, so this module uses intervals
instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions.columns import ColumnOrName, column, div

TIME_ZONE = "Europe/Oslo"
EPOCH = datetime(1970, 1, 1)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"


def at(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` would convert the value to an instant."""
    if moment.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {moment}")
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def to_instant(moment: datetime) -> Column:
    """Return a ``timestamp_ltz`` literal for ``moment``, interpreted as Oslo local time."""
    return F.expr(
        f"TIMESTAMP_LTZ '{moment.replace(tzinfo=ZoneInfo(TIME_ZONE)).isoformat()}'"
    )


def in_time_range(timestamp: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check whether ``timestamp`` is in the half-open range ``[start, end)``."""
    return (column(timestamp) >= at(start)) & (column(timestamp) < at(end))


def is_on_days(col_name: str, epoch_days: Iterable[int]) -> Column:
    """Check whether a timestamp column falls on any of the given days since ``EPOCH``.

    Uses range predicates so the filter can be pushed down to the Parquet scan.
    """
    day_set = set(epoch_days)
    boundary_days = sorted(day_set ^ {day + 1 for day in day_set})
    bounds = [
        f"cast(date_from_unix_date({day}) AS timestamp_ntz)" for day in boundary_days
    ]
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return F.expr(
        " OR ".join(
            f"{col_name} >= {start} AND {col_name} < {end}" for start, end in ranges
        )
        or "false"
    )


def epoch_day(timestamp: ColumnOrName) -> Column:
    return F.unix_date(column(timestamp).cast("date"))


def length(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_micros(timestamp: ColumnOrName, micros: Column | int) -> Column:
    return column(timestamp) + F.expr(MICROSECOND_INTERVAL) * micros


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return div(column(end) - column(start), F.expr(MICROSECOND_INTERVAL))


def micros_into_period(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return microseconds since the start of the enclosing minute, hour, day or other period."""
    return F.pmod(micros_between(at(EPOCH), timestamp), period_micros)


def truncate_to_period(timestamp: ColumnOrName, period_micros: int) -> Column:
    return add_micros(timestamp, -micros_into_period(timestamp, period_micros))


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(column(timestamp).cast("date"), "week")


def to_wall_clock(instant: ColumnOrName) -> Column:
    """Convert an instant to Oslo local time."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(TIME_ZONE), add_micros(at(EPOCH), F.unix_micros(instant))
    )


def to_wall_clock_micros(instant: ColumnOrName) -> Column:
    """Convert an instant to Oslo local time, in microseconds since ``EPOCH``.

    The time zone is resolved once rather than per row.
    """
    return F.unix_micros(F.from_utc_timestamp(instant, TIME_ZONE))


def unix_micros_to_wall_clock(unix_micros: int) -> datetime:
    """Convert Unix microseconds to Oslo local time; the scalar version of ``to_wall_clock``."""
    instant = EPOCH.replace(tzinfo=UTC) + timedelta(microseconds=unix_micros)
    return instant.astimezone(ZoneInfo(TIME_ZONE)).replace(tzinfo=None)


def to_local_date(instant: ColumnOrName) -> Column:
    return to_wall_clock(instant).cast("date")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp with six fractional digits, for readers that can't represent year 9999."""
    return F.regexp_replace(
        F.concat(column(timestamp).cast("string"), F.lit("000000")),
        r"(:\d\d:\d\d)\.?(\d{6})\d*",
        "$1.$2",
    )
