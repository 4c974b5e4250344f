"""Constants and expressions for classifying states and ordering state changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.columns import ColumnOrName, column

# The states in which a case is finished.
TERMINAL_STATES = (
    "AVSLUTTET",
    "TIL_INFOTRYGD",
    "SELVSTENDIG_AVSLUTTET",
    "SELVSTENDIG_TIL_INFOTRYGD",
)
# The state in which a case waits for the employer's income report.
AWAITING_INCOME_REPORT = "AVVENTER_INNTEKTSMELDING"
# Valid payment types.
PAYMENT_TYPES = ("UTBETALING", "ANNULLERING", "ETTERUTBETALING", "REVURDERING")


def is_terminal(state: ColumnOrName = "state") -> Column:
    return column(state).isin(*TERMINAL_STATES)


def is_start(state: ColumnOrName = "state") -> Column:
    return column(state).endswith("START")


def delivery_delay() -> Column:
    """Return the wall-clock delay from a change to its arrival, in microseconds."""
    return clock.micros_between("changed_at", clock.to_wall_clock("arrived_at"))


def is_late() -> Column:
    return delivery_delay() > clock.HOUR


def change_time(struct_name: str | None = None) -> Column:
    """Return the change time as a sortable struct with nanosecond precision; greater is newer.

    Reads from the ``struct_name`` column if given, otherwise from the top-level columns.
    """
    prefix = f"{struct_name}." if struct_name else ""
    return F.expr(f"struct({prefix}changed_at, {prefix}changed_nanos)")


def precedence_key(*arrival_cols: str) -> Column:
    """Return a sort key that is greatest for the latest change; the earliest arrival wins ties."""
    tiebreakers = ", ".join(f"~{name}" for name in arrival_cols)
    return F.expr(f"struct(changed_at, changed_nanos, {tiebreakers})")
