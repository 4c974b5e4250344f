"""The payment system's business hours: Monday to Friday, ignoring public holidays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.clock import DAY, HOUR, MINUTE, SECOND, WEEK
from casewatch.functions.columns import ColumnOrName, div

# Business hours run from 06:00:00 to 20:59:59, inclusive.
OPENING_TIME = 6 * HOUR
CLOSING_TIME = 20 * HOUR + 59 * MINUTE + 59 * SECOND
WORKING_DAYS = 5

_FIRST_MONDAY = datetime(1, 1, 1)


def is_open(timestamp: Column, nanos: Column) -> Column:
    """Check whether ``timestamp`` is within business hours.

    ``nanos`` is needed to exclude times less than a microsecond past closing.
    """
    upper_bound = F.when(nanos > 0, CLOSING_TIME - 1).otherwise(CLOSING_TIME)
    return (F.weekday(timestamp) < WORKING_DAYS) & clock.micros_into_period(
        timestamp, DAY
    ).between(OPENING_TIME, upper_bound)


def next_opening(timestamp: Column) -> Column:
    """Return the first opening time after ``timestamp``."""
    candidate_day = F.date_add(
        clock.add_micros(timestamp, -OPENING_TIME).cast("date"), 1
    )
    working_day = F.when(
        F.weekday(candidate_day) < WORKING_DAYS, candidate_day
    ).otherwise(F.next_day(candidate_day, "Mon"))
    return clock.add_micros(working_day.cast("timestamp_ntz"), OPENING_TIME)


def open_micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds of business hours between two timestamps, in constant time."""
    return _open_micros_until(end) - _open_micros_until(start)


def _open_micros_until(timestamp: ColumnOrName) -> Column:
    open_micros_per_day = CLOSING_TIME - OPENING_TIME
    full_weeks = div(clock.micros_between(clock.at(_FIRST_MONDAY), timestamp), WEEK)
    full_days = full_weeks * WORKING_DAYS + F.least(
        F.weekday(timestamp), F.lit(WORKING_DAYS)
    )
    micros_since_opening = F.greatest(
        clock.micros_into_period(timestamp, DAY) - OPENING_TIME, F.lit(0)
    )
    partial_day_micros = F.when(
        F.weekday(timestamp) < WORKING_DAYS,
        F.least(micros_since_opening, F.lit(open_micros_per_day)),
    )
    return full_days * open_micros_per_day + partial_day_micros.otherwise(0)
