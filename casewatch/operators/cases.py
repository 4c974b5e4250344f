"""Operations on the case table, which holds one current row per case.

An upsert inserts a missing case and replaces an existing row only if it is strictly newer. A delete
leaves no tombstone, so any later upsert reinserts the case. Log replay therefore needs no
iteration: a case's final row is its latest upsert after its last delete, and both are aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock, schedule
from casewatch.functions.problems import first_problem
from casewatch.functions.states import change_time, is_terminal, precedence_key
from casewatch.functions.wire import CHANGE
from casewatch.operators.deadlines import Rules, assign_deadlines, with_schedule
from casewatch.operators.latest import (
    get_latest_field_exprs,
    get_latest_per_key,
    build_update_exprs,
)
from casewatch.operators.messages import ParsedBatch
from casewatch.operators.skew import join_updates, lookup
from casewatch.schemas import REMINDER_FEEDBACK, TOPIC_RECORDS
from casewatch.sources.scratch import materialize

# Columns copied from the winning upsert.
_UPSERT_COLUMNS = (
    "person_id",
    "employer_id",
    "state",
    "changed_at",
    "changed_nanos",
    "payload",
)
_NET_ACTIONS_SQL = """
    explode(filter(array('delete', 'upsert'),
                   action -> if(action = 'delete', deletes > 0, newest IS NOT NULL)))
"""


def compute_net_effects(mutations: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Reduce mutations to one row per case, or per case and the ``per`` columns.

    ``last_delete`` is the ``(seq, position)`` of the last delete and ``deletes`` the delete count.
    ``first`` and ``newest`` are the first and the winning upsert after the last delete.
    ``mutations`` is read more than once and must be materialized.
    """
    keys = ["case_id", *per]
    last_deletes = (
        mutations.filter("action = 'delete'")
        .groupBy(*keys)
        .agg(F.expr("max(struct(seq, position)) AS deleted_at"))
    )
    relevant = lookup(mutations, last_deletes, keys, rows_are_stored=True).filter(
        "action = 'delete' OR deleted_at IS NULL OR struct(seq, position) > deleted_at"
    )
    return _aggregate_mutations(relevant, keys)


def compute_batch_effects(batch: ParsedBatch) -> DataFrame:
    """Compute the net effects of a parsed batch; see ``compute_net_effects``."""
    only_upserts = batch.kinds == (CHANGE,)
    mutations = batch.mutations
    return (
        _aggregate_mutations(mutations, ["case_id"])
        if only_upserts
        else compute_net_effects(mutations)
    )


def compute_batch_effects_with_payloads(batch: ParsedBatch) -> DataFrame:
    """Compute batch effects with the winning upserts' payloads. No other payloads are shuffled."""
    effects = materialize(compute_batch_effects(batch))
    join_keys = [*batch.source.key, "kind", "position"]
    latest_upserts = effects.filter("newest IS NOT NULL").select(
        "*", *(f"newest.{key}" for key in join_keys)
    )
    payloads = reduce(DataFrame.union, map(materialize, batch.payloads(latest_upserts)))
    return (
        latest_upserts.join(payloads.dropDuplicates(join_keys), join_keys)
        .unionByName(effects.filter("newest IS NULL"), allowMissingColumns=True)
        .withColumn("newest", F.col("newest").withField("payload", F.col("payload")))
        .select(effects.columns)
    )


def apply_effects(cases: DataFrame, effects: DataFrame, rules: Rules) -> DataFrame:
    """Apply effects to the full case table, adding the audit columns of ``merge_effects``."""
    return _with_deadlines(_merge_into_table(cases, effects), rules)


def replay_mutations(cases: DataFrame, mutations: DataFrame, rules: Rules) -> DataFrame:
    """Run ``apply_effects`` for materialized mutations with payloads, such as compacted ones."""
    return apply_effects(cases, compute_net_effects(mutations), rules)


def upsert_cases(cases: DataFrame, upserts: DataFrame, rules: Rules) -> DataFrame:
    """Apply upserts in a single pass; the upsert-only equivalent of ``replay_mutations``."""
    return _with_deadlines(
        _merge_into_table(cases, _aggregate_mutations(upserts, ["case_id"])), rules
    )


def delete_cases(cases: DataFrame, deletes: DataFrame) -> DataFrame:
    """Apply deletes to the case table. Duplicate and unknown ids have no effect."""
    return cases.join(deletes.select("case_id").distinct(), "case_id", "left_anti")


def get_current_cases(cases: DataFrame, mutations: DataFrame) -> DataFrame:
    """Replay mutations for reports, returning only each case's ids, state and change time."""
    projected = cases.selectExpr(
        "case_id", *(name for name in _UPSERT_COLUMNS if name != "payload")
    )
    return _merge_into_table(projected, compute_net_effects(mutations)).selectExpr(
        *projected.columns
    )


def merge_effects(
    affected_cases: DataFrame, effects: DataFrame, rules: Rules
) -> DataFrame:
    """Merge effects into the affected subset of the table, keeping removed rows in the output.

    ``outcome`` is ``kept``, ``added``, ``changed``, ``removed``, or ``restored`` for a case that
    was deleted and reinserted unchanged; ``was_deleted`` is true if any delete targeted the case.
    ``source_seq`` and ``source_kind`` identify the message that produced a new row.
    """
    joined = affected_cases.join(effects, "case_id", "full")
    return _with_deadlines(_resolve_effects(joined, affected_cases.columns), rules)


def is_removed() -> Column:
    return F.expr("outcome = 'removed'")


def explode_net_actions(effects: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Emit each case's net ``delete`` and ``upsert`` as rows; the upsert is the row to insert."""
    return effects.selectExpr(
        "case_id",
        *per,
        f"{_NET_ACTIONS_SQL} AS action",
        "newest.*",
        "first.arrived_at AS created_at",
    )


def compact_mutations(effects: DataFrame) -> DataFrame:
    """Convert effects to at most two equivalent mutations per case, including payloads."""
    upsert_cols = ("kind", *_UPSERT_COLUMNS)
    return effects.selectExpr("*", f"{_NET_ACTIONS_SQL} AS action").selectExpr(
        "case_id",
        "action",
        "if(action = 'upsert', newest.seq, last_delete.seq) AS seq",
        "if(action = 'upsert', newest.position, last_delete.position) AS position",
        *(
            f"if(action = 'upsert', newest.{name}, NULL) AS {name}"
            for name in upsert_cols
        ),
        "if(action = 'upsert', first.arrived_at, NULL) AS arrived_at",
    )


def flag_terminal_states(cases: DataFrame) -> DataFrame:
    return cases.withColumn("is_terminal", is_terminal())


def is_archivable(cutoff: datetime) -> Column:
    """Match cases that reached a terminal state before ``cutoff``.

    Newer terminal rows are still needed to reject late-arriving changes.
    """
    return is_terminal() & (F.col("changed_at") < clock.at(cutoff))


def flag_outdated_deadlines(cases: DataFrame, rules: Rules) -> DataFrame:
    """Flag non-terminal cases whose deadline does not match the policies; see ``newly_flagged``.

    A deadline is measured from the last reminder, or from the change if none was sent. Cases that
    were reminded at an unknown time cannot be checked and are left unchanged.
    """
    never_reminded = F.col("reminder_count") == 0
    base_time = F.when(never_reminded, F.col("changed_at")).otherwise(
        F.col("last_sent_at")
    )
    scheduled = with_schedule(
        cases, rules, base_time, F.when(never_reminded, F.col("changed_nanos"))
    )
    is_allowed = schedule.is_allowed_deadline(
        F.col("schedule"), F.col("next_reminder_at")
    )
    is_outdated = F.isnotnull(base_time) & ~is_terminal() & ~is_allowed
    return (
        scheduled.withColumn("newly_flagged", is_outdated & ~F.col("needs_recompute"))
        .withColumn("needs_recompute", F.expr("needs_recompute OR newly_flagged"))
        .drop("schedule")
    )


def recompute_flagged(cases: DataFrame, rules: Rules) -> DataFrame:
    """Recompute flagged cases' deadlines from their change time and mark them ``recomputed``."""
    cleared = cases.withColumns(
        {"recomputed": F.col("needs_recompute"), "needs_recompute": F.lit(False)}
    )
    return assign_deadlines(cleared, rules, where=F.col("recomputed"))


def validate_feedback(feedback: DataFrame) -> DataFrame:
    """Add ``problems``, listing any null columns. All feedback columns are required."""
    null_checks = (
        first_problem(F.lit(name), {"null": F.isnull(name)})
        for name in REMINDER_FEEDBACK.columns
    )
    return feedback.withColumn("problems", F.concat(*null_checks))


def apply_not_reminded(
    cases: DataFrame, feedback: DataFrame, rules: Rules
) -> DataFrame:
    """Update each case from its latest complete feedback record, if that is newer than the row.

    Updated rows reference the record in ``feedback_id``. Feedback never inserts a case.
    """
    latest_feedback = get_latest_per_key(feedback.dropna(), "case_id", "feedback_id")
    updates = get_latest_field_exprs("state", "changed_at", "changed_nanos")
    corrected = (
        cases.join(latest_feedback, "case_id", "left")
        .withColumn(
            "wins", F.isnotnull("newest") & (change_time("newest") > change_time())
        )
        .selectExpr(
            *build_update_exprs(cases.columns, updates),
            "if(wins, newest.feedback_id, NULL) AS feedback_id",
        )
    )
    return assign_deadlines(corrected, rules, where=F.isnotnull("feedback_id"))


def _aggregate_mutations(mutations: DataFrame, keys: Sequence[str]) -> DataFrame:
    candidate_cols = (*_UPSERT_COLUMNS, "origin", *TOPIC_RECORDS.key)
    upsert_fields = ", ".join(
        name for name in candidate_cols if name in mutations.columns
    )
    upsert = F.expr(f"struct(seq, position, kind, {upsert_fields})")
    arrival_struct = "struct(seq, position, kind, arrived_at)"
    precedence = F.when(F.expr("action = 'upsert'"), precedence_key("seq", "position"))
    return mutations.groupBy(*keys).agg(
        F.expr(
            "max(if(action = 'delete', struct(seq, position), NULL)) AS last_delete"
        ),
        F.expr("count_if(action = 'delete') AS deletes"),
        F.expr(f"min(if(action = 'upsert', {arrival_struct}, NULL)) AS first"),
        F.max_by(upsert, precedence).alias("newest"),
    )


def _merge_into_table(cases: DataFrame, effects: DataFrame) -> DataFrame:
    return _resolve_effects(
        join_updates(cases, effects, "case_id"), cases.columns
    ).filter(~is_removed())


def _resolve_effects(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Resolve each existing row against its effects. A missing row has all-null columns."""
    is_retained = F.expr("state IS NOT NULL AND last_delete IS NULL")
    should_upsert = F.isnotnull("newest") & (
        ~is_retained | (change_time("newest") > change_time())
    )
    created_at = "if(survives, created_at, first.arrived_at)"
    updates = {
        **get_latest_field_exprs(*_UPSERT_COLUMNS, "origin"),
        "created_at": created_at,
    }
    outcome = """
        CASE WHEN NOT wins THEN if(survives, 'kept', 'removed')
             WHEN state IS NULL THEN 'added'
             WHEN (newest.state, newest.changed_at, newest.changed_nanos)
                  = (state, changed_at, changed_nanos) THEN 'restored'
             ELSE 'changed' END
    """
    return (
        joined.filter("state IS NOT NULL OR newest IS NOT NULL")
        .withColumns({"survives": is_retained, "wins": should_upsert})
        .selectExpr(
            *build_update_exprs(columns, updates),
            f"{outcome} AS outcome",
            "last_delete IS NOT NULL AS was_deleted",
            "if(wins, newest.seq, NULL) AS source_seq",
            "if(wins, newest.kind, NULL) AS source_kind",
        )
    )


def _with_deadlines(resolved: DataFrame, rules: Rules) -> DataFrame:
    """Assign deadlines after the merge, to avoid computing them for the many superseded upserts."""
    return assign_deadlines(resolved, rules, where=F.isnotnull("source_seq"))
