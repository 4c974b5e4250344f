"""A change data feed that records the effect of each mutation on the case table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators.ordered import prepare_ordered_rows, max_before, sum_before

_ROW_COLUMNS = ("state", "changed_at", "changed_nanos")

_EFFECT_SQL = """
    CASE WHEN action = 'delete' THEN if(before IS NULL, 'absent', 'deleted')
         WHEN before IS NULL THEN 'inserted'
         WHEN (changed_at, changed_nanos) = (before.changed_at, before.changed_nanos) THEN 'tied'
         WHEN (changed_at, changed_nanos) > (before.changed_at, before.changed_nanos)
             THEN 'replaced'
         ELSE 'outdated' END
"""
_AFTER_IMAGE_SQL = """
    CASE WHEN effect IN ('inserted', 'replaced') THEN struct(state, changed_at, changed_nanos)
         WHEN effect IN ('tied', 'outdated') THEN before END
"""


def build_change_feed(cases: DataFrame, mutations: DataFrame) -> DataFrame:
    """Return one row per mutation, with its ``effect`` and the ``before`` and ``after`` images.

    Both images are structs of state and change time, null while the case is absent. Deletes split
    a case's log into generations (``life``), and within each the current row is the
    highest-precedence upsert so far. Replay is therefore a running count of deletes followed by a
    running maximum.
    """
    order_cols = ["seq", "position"]
    log_rows = mutations.selectExpr(
        "case_id", *order_cols, "kind", "action", *_ROW_COLUMNS
    )
    # An existing row has a null seq, so it sorts first, and it takes precedence on ties.
    existing_rows = cases.selectExpr("case_id", "'upsert' AS action", *_ROW_COLUMNS)
    precedence = "life, changed_at, changed_nanos, seq IS NULL, ~seq, ~position"
    scanned = (
        prepare_ordered_rows(
            log_rows.unionByName(existing_rows, allowMissingColumns=True),
            ["case_id"],
            order_cols,
        )
        .scan(life=sum_before(F.expr("int(action = 'delete')")))
        .scan(
            best=max_before(
                F.expr(f"if(action = 'upsert', struct({precedence}, state), NULL)")
            )
        )
    )
    before_image = "if(best.life = life, struct(best.state, best.changed_at, best.changed_nanos), NULL)"
    return (
        scanned.rows.filter("seq IS NOT NULL")
        .withColumn("before", F.expr(before_image))
        .withColumn("effect", F.expr(_EFFECT_SQL))
        .selectExpr(
            *order_cols,
            "case_id",
            "kind",
            "effect",
            "before",
            f"{_AFTER_IMAGE_SQL} AS after",
        )
    )


def get_case_updates(cases: DataFrame, mutations: DataFrame) -> DataFrame:
    """Return mutations that changed the table, with the after image (before image for deletes)."""
    return (
        build_change_feed(cases, mutations)
        .filter("effect IN ('inserted', 'replaced', 'deleted')")
        .withColumn("shown", F.coalesce("after", "before"))
        .select("seq", "position", "case_id", "effect", "shown.*")
    )
