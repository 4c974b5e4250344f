"""Score how anomalous a case's state transitions are under a first-order Markov model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators.skew import lookup, lookup_materialized
from casewatch.schemas import Table
from casewatch.sources.tables import read_table, write_table

MOVE_COUNTS = Table(
    "move_counts", {"from_state": "string", "to_state": "string", "seen": "bigint"}
)


def train(transitions: DataFrame, model_path: str) -> None:
    """Count the transitions between each pair of states and save the counts."""
    write_table(
        transitions.groupBy("from_state", "to_state").agg(F.expr("count(*) AS seen")),
        model_path,
    )


def score(transitions: DataFrame, model_path: str) -> DataFrame:
    """Return the mean and maximum surprisal (negative log probability) of each case's transitions.

    Uses add-one (Laplace) smoothing over the known states, plus one bucket for all unknown states.
    """
    counts = read_table(transitions.sparkSession, MOVE_COUNTS, model_path)
    num_states = (
        counts.selectExpr("explode(array(from_state, to_state))").distinct().count() + 1
    )
    exit_counts = counts.groupBy("from_state").agg(F.expr("sum(seen) AS exits"))
    with_counts = lookup(
        lookup_materialized(transitions, counts, ["from_state", "to_state"]),
        exit_counts,
        ["from_state"],
    )
    surprisal = f"ln((coalesce(exits, 0) + {num_states}) / (coalesce(seen, 0) + 1))"
    return with_counts.groupBy("case_id").agg(
        F.expr("count(*) AS moves"),
        F.expr(f"avg({surprisal}) AS mean_surprise"),
        F.expr(f"max({surprisal}) AS max_surprise"),
    )
