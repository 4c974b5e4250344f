"""Interleave not-reminded replies with the messages of a log.

A reply is applied just before the lowest-seq message that arrived after it was received. It
overwrites the case's state and change time if the case exists at that point and the reply is
strictly newer. It then blocks older upserts like any other row, so replies and messages can't be
applied in separate passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.operators.cases import explode_net_actions, compute_net_effects
from casewatch.operators.ordered import (
    prepare_ordered_rows,
    max_before,
    previous_non_null,
    sum_before,
)
from casewatch.operators.skew import join_materialized, lookup_materialized
from casewatch.sources.scratch import materialize


def assign_reply_seq(replies: DataFrame, log: DataFrame) -> DataFrame:
    """Add the ``seq`` of the message each reply precedes, or the maximum long if there is none."""
    arrivals = log.select(
        "seq", (-clock.to_wall_clock_micros("arrived_at")).alias("age")
    ).distinct()
    replies_with_age = replies.withColumn(
        "age", clock.micros_between("received_at", clock.at(clock.EPOCH))
    )
    events = replies_with_age.unionByName(arrivals, allowMissingColumns=True)
    # Sort newest first. A reply has a null seq, so it sorts before messages with the same timestamp.
    scanned = prepare_ordered_rows(events, [], ["age", "seq", "feedback_id"]).scan(
        low=max_before(F.expr("~seq"))
    )
    seq_expr = f"coalesce(~low, {2**63 - 1}) AS seq"
    return scanned.rows.filter("seq IS NULL").selectExpr(*replies.columns, seq_expr)


def interleave_replies(mutations: DataFrame, sequenced_replies: DataFrame) -> DataFrame:
    """Reduce mutations and replies to each case's net ``delete``, ``upsert`` and ``reply``.

    Applying the net actions is equivalent to applying every action in order. The stored row is not
    needed, because its change time only blocks older actions and the net actions are the newest.
    However, a case's first replies only apply if the case already exists, so a case with replies
    gets two sets of actions, with ``assumes`` set to ``present`` or ``absent``. ``mutations`` must
    be materialized.
    """
    reply_case_ids = materialize(sequenced_replies.select("case_id").distinct())
    keys = ["case_id", "assumes"]
    order_by = ["seq", "position", "feedback_id"]
    affected_mutations = lookup_materialized(
        mutations, reply_case_ids, ["case_id"], "left_semi"
    )
    actions = (
        sequenced_replies.selectExpr("*", "-1 AS position", "'reply' AS action")
        .unionByName(affected_mutations, allowMissingColumns=True)
        .selectExpr("*", "explode(array('present', 'absent')) AS assumes")
    )
    is_present = "coalesce(last_mutation = 'upsert', assumes = 'present')"
    is_candidate = f"action = 'upsert' OR action = 'reply' AND {is_present}"
    version = F.expr(
        f"if({is_candidate}, struct(life, changed_at, changed_nanos), NULL)"
    )
    scanned = (
        prepare_ordered_rows(actions, keys, order_by)
        .scan(
            life=sum_before(F.expr("int(action = 'delete')")),
            last_mutation=previous_non_null(F.expr("nullif(action, 'reply')")),
        )
        .scan(best=max_before(version))
    )
    is_newer = version.isNotNull() & (F.isnull("best") | (version > F.col("best")))
    applied_actions = materialize(
        scanned.rows.filter(is_newer | F.expr("action = 'delete'"))
    )
    last_actions = applied_actions.groupBy(*keys).agg(
        F.max_by(F.struct("*"), F.struct(*order_by)).alias("step")
    )
    effects_without_replies = join_materialized(
        compute_net_effects(mutations), reply_case_ids, ["case_id"], "left_anti"
    )
    effects_with_replies = compute_net_effects(
        applied_actions.filter("action <> 'reply'"), per=["assumes"]
    )
    effects = effects_with_replies.unionByName(
        effects_without_replies.withColumn("assumes", F.lit("nothing"))
    )
    return explode_net_actions(effects, per=["assumes"]).unionByName(
        last_actions.select("step.*").filter("action = 'reply'"),
        allowMissingColumns=True,
    )
