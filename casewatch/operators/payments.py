"""Maintain the payment table (one current row per payment) from a typed feed of status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.formats import is_uuid
from casewatch.functions.problems import first_problem, has_problems
from casewatch.functions.states import PAYMENT_TYPES, change_time
from casewatch.operators.deadlines import Rules, assign_deadlines
from casewatch.operators.latest import (
    get_latest_field_exprs,
    get_latest_per_key,
    build_update_exprs,
)
from casewatch.operators.skew import join_updates
from casewatch.schemas import PAYMENT_CHANGES


def split_valid_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid changes, and the invalid ones with their ``problems``.

    A change is valid if it has no nulls, its ``payment_id`` is a UUID and its payment type is known.
    """
    checks = {name: {"null": F.isnull(name)} for name in PAYMENT_CHANGES.columns}
    checks["payment_id"]["not_uuid"] = ~is_uuid(F.col("payment_id"))
    checks["payment_type"]["unknown_type"] = ~F.col("payment_type").isin(*PAYMENT_TYPES)
    problems = F.concat(
        *(first_problem(F.lit(name), conditions) for name, conditions in checks.items())
    )
    validated = changes.withColumn("problems", problems)
    return validated.filter(~has_problems()).drop("problems"), validated.filter(
        has_problems()
    )


def apply_payment_changes(payments: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Upsert the latest change for each payment, without assigning new deadlines.

    ``change_id`` identifies the applied change, if any. On a tie, the existing row is kept.
    ``payments`` may omit any column except the id and change time.
    """
    first_seen = clock.to_wall_clock(F.min_by("arrived_at", "change_id")).alias(
        "first_seen"
    )
    latest_changes = get_latest_per_key(
        valid_changes, "payment_id", "change_id", also=[first_seen]
    )
    update_columns = set(valid_changes.columns) - {"payment_id"}
    new_values = {
        **get_latest_field_exprs(*update_columns),
        "created_at": "coalesce(created_at, first_seen)",
    }
    is_newer = F.isnull("changed_at") | (change_time("newest") > change_time())
    return (
        join_updates(payments, latest_changes, "payment_id")
        .withColumn("wins", F.isnotnull("newest") & is_newer)
        .selectExpr(
            *build_update_exprs(payments.columns, new_values),
            "if(wins, newest.change_id, NULL) AS change_id",
        )
    )


def upsert_payments(
    payments: DataFrame, valid_changes: DataFrame, rules: Rules
) -> DataFrame:
    """Apply the changes and assign deadlines to changed rows; a status without a policy gets none."""
    merged = apply_payment_changes(payments, valid_changes)
    return assign_deadlines(merged, rules, where=F.isnotnull("change_id"))
