"""Deadline calculation for a single case, used to reschedule its timer.

Results match the DataFrame version in ``operators.deadlines`` exactly, including the random jitter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from xxhash import xxh64_intdigest

from casewatch.functions.clock import DAY, EPOCH, HOUR, MINUTE, length
from casewatch.functions.opening_hours import CLOSING_TIME, OPENING_TIME, WORKING_DAYS
from casewatch.functions.schedule import NEVER, NIGHT_DELAYS

_NEVER_MICROS = length(NEVER - EPOCH)
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class DeadlineCalculator:
    """Computes deadlines. ``policies`` maps a state to its ``(policy, min_hours, max_hours)``."""

    policies: Mapping[str, tuple[str, int, int]]
    seed: int

    def after(self, base_micros: int, nanos: int, case_id: str, state: str) -> int:
        anchor, hour_offsets, n_minutes = _get_allowed_deadlines(
            base_micros, nanos, *self.policies.get(state, ("night", 0, 0))
        )
        seed_bytes = _int_to_bytes(self.seed, 4 if -(2**31) <= self.seed < 2**31 else 8)
        hour_hash = _spark_xxhash64(
            seed_bytes, case_id.encode(), state.encode(), _int_to_bytes(base_micros)
        )
        return (
            anchor
            + hour_offsets[hour_hash % len(hour_offsets)] * HOUR
            + _spark_xxhash64(_int_to_bytes(hour_hash)) % n_minutes * MINUTE
        )


def _get_allowed_deadlines(
    base_micros: int, nanos: int, policy: str, min_hours: int, max_hours: int
) -> tuple[int, Sequence[int], int]:
    if policy == "never":
        return _NEVER_MICROS, [0], 1
    is_business_hours = _is_working_day(
        base_micros
    ) and OPENING_TIME <= base_micros % DAY <= CLOSING_TIME - (nanos > 0)
    if policy == "fixed" or (policy == "business" and is_business_hours):
        return base_micros, [1], 1
    if policy == "business":
        previous_opening = base_micros - (base_micros - OPENING_TIME) % DAY
        next_openings = (previous_opening + days * DAY for days in (1, 2, 3))
        return next(filter(_is_working_day, next_openings)), [0, 1], 60
    minute_zero = base_micros - base_micros % HOUR + base_micros % MINUTE
    if policy == "spread":
        step = 1 if min_hours <= max_hours else -1
        return minute_zero, range(min_hours, max_hours + step, step), 60
    return minute_zero, NIGHT_DELAYS[base_micros % DAY // HOUR], 60


def _is_working_day(time: int) -> bool:
    return (time // DAY + EPOCH.weekday()) % 7 < WORKING_DAYS


def _int_to_bytes(value: int, size: int = 8) -> bytes:
    return value.to_bytes(size, "little", signed=True)


def _spark_xxhash64(*values: bytes) -> int:
    """Replicate Spark's ``xxhash64``, which seeds each value's hash with the previous digest."""
    digest = _SPARK_HASH_SEED
    for value in values:
        digest = xxh64_intdigest(value, digest)
    return digest - (digest >> 63 << 64)
