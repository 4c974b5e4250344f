"""A common representation of the deadlines allowed by each of the five policies.

A *schedule* is a struct ``(anchor, hours, minutes)``. An allowed deadline is ``anchor`` plus one of
the offsets in ``hours`` plus a whole number of minutes in ``[0, minutes)``, and both offsets are
sampled uniformly. Deadline assignment, bounds, audits and forecasts all use this struct, so they
interpret each policy consistently.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.clock import HOUR, MINUTE
from casewatch.functions.columns import div
from casewatch.functions.opening_hours import is_open, next_opening

# Sentinel deadline for cases that never get a reminder.
NEVER = datetime(9999, 1, 1)
# The night policy's target hours of the day, and the lead time it adds before targeting one.
NIGHT_HOURS_OF_DAY = (0, 1, 2, 3, 4, 5, 18, 19, 20, 21, 22, 23)
EVENING_START_HOUR = 18
NIGHT_LEAD_HOURS = 12


def _hours_until_night(base_hour: int) -> tuple[int, ...]:
    """Return the delay in hours from ``base_hour`` for each target night hour.

    The calculation uses the absolute difference from the target, so some delays end in a different
    night hour than the one targeted.
    """
    start_hour = (base_hour + NIGHT_LEAD_HOURS) % 24
    morning_delays = [
        24 - abs(target - start_hour)
        for target in NIGHT_HOURS_OF_DAY
        if target < EVENING_START_HOUR
    ]
    evening_delays = [
        abs(target - start_hour)
        for target in NIGHT_HOURS_OF_DAY
        if target >= EVENING_START_HOUR
    ]
    return tuple(NIGHT_LEAD_HOURS + delay for delay in morning_delays + evening_delays)


# Delays in hours, indexed by base hour and then by position in NIGHT_HOURS_OF_DAY.
NIGHT_DELAYS = tuple(map(_hours_until_night, range(24)))


def build_schedule(base_time: Column, nanos: Column) -> Column:
    """Build a schedule from ``base_time`` and the row's ``policy``, ``min_hours`` and ``max_hours``.

    Returns null if the policy is null. Unrecognized policies fall back to ``night``.
    """
    policy = F.col("policy")
    is_business_policy = policy == "business"
    base_at_minute_zero = clock.add_micros(
        base_time, F.minute(base_time).cast("bigint") * -MINUTE
    )
    return (
        F.when(
            policy == "never", _schedule_struct(clock.at(NEVER), F.expr("array(0)"), 1)
        )
        .when(
            (policy == "fixed") | (is_business_policy & is_open(base_time, nanos)),
            _schedule_struct(base_time, F.expr("array(1)"), 1),
        )
        .when(
            is_business_policy,
            _schedule_struct(next_opening(base_time), F.expr("array(0, 1)"), 60),
        )
        .when(
            policy == "spread",
            _schedule_struct(
                base_at_minute_zero, F.sequence("min_hours", "max_hours"), 60
            ),
        )
        .when(
            policy.isNotNull(),
            _schedule_struct(
                base_at_minute_zero, F.get(_night_delays_array(), F.hour(base_time)), 60
            ),
        )
    )


def pick_deadline(schedule: Column, hour_draw: Column, minute_draw: Column) -> Column:
    """Select an allowed deadline from the schedule using two random integers."""
    hours = schedule["hours"]
    return _compute_deadline(
        schedule,
        F.get(hours, draw_index(hours, hour_draw)),
        F.pmod(minute_draw, schedule["minutes"]),
    )


def draw_index(choices: Column, draw: Column) -> Column:
    return F.pmod(draw, F.size(choices)).cast("int")


def earliest_deadline(schedule: Column) -> Column:
    return _compute_deadline(schedule, F.array_min(schedule["hours"]), F.lit(0))


def latest_deadline(schedule: Column) -> Column:
    return _compute_deadline(
        schedule, F.array_max(schedule["hours"]), schedule["minutes"] - 1
    )


def is_allowed_deadline(schedule: Column, deadline: Column) -> Column:
    """Check whether the schedule can produce exactly this deadline."""
    delay = clock.micros_between(schedule["anchor"], deadline)
    return (
        (delay >= 0)
        & (delay % MINUTE == 0)
        & (div(delay % HOUR, MINUTE) < schedule["minutes"])
        & F.array_contains(schedule["hours"], div(delay, HOUR))
    )


def _schedule_struct(anchor: Column, hours: Column, minutes: int) -> Column:
    return F.struct(
        anchor.alias("anchor"), hours.alias("hours"), F.lit(minutes).alias("minutes")
    )


def _compute_deadline(schedule: Column, hours: Column, minutes: Column) -> Column:
    return clock.add_micros(
        schedule["anchor"], hours * HOUR + minutes.cast("bigint") * MINUTE
    )


def _night_delays_array() -> Column:
    return F.expr(f"array({', '.join(f'array{delays}' for delays in NIGHT_DELAYS)})")
