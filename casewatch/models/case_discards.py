"""Predict the risk that a new case is eventually discarded.

The odds are those of its initial state, multiplied by an employer factor. Both are lookup tables
with one row per value, so the model scales to any number of employers. Unseen employers get a
neutral factor of 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators.skew import lookup_materialized
from casewatch.sources.tables import write_table

# Pseudo-count that shrinks a rare state's rate towards the overall rate.
_PRIOR_CASES = 20
# Pseudo-count added to observed and expected discards to shrink a small employer's factor towards 1.
_PRIOR_DISCARDS = 2


def train(new_cases: DataFrame, model_path: str) -> None:
    """Fit and save state rates and employer factors from ``summarize_case_lifecycles`` rows."""
    discards = "count_if(discarded)"
    overall = new_cases.selectExpr(f"({discards} + 1) / (count(*) + 2) AS rate")
    (rate,) = write_table(overall, f"{model_path}/overall").first()
    state_rate = f"({discards} + {_PRIOR_CASES * rate}D) / (count(*) + {_PRIOR_CASES})"
    states = new_cases.groupBy("first_state").agg(F.expr(f"{state_rate} AS state_rate"))
    states = write_table(states, f"{model_path}/states")
    with_state_rate = lookup_materialized(new_cases, states, ["first_state"])
    prior_negatives = f"{_PRIOR_DISCARDS * (1 - rate) / rate}D"
    factor = f"""
        ({discards} + {_PRIOR_DISCARDS}) / (sum(state_rate) + {_PRIOR_DISCARDS})
        * (sum(1 - state_rate) + {prior_negatives}) / (count_if(NOT discarded) + {prior_negatives})
    """
    employers = with_state_rate.groupBy("employer_id").agg(
        F.expr(f"{factor} AS employer_factor")
    )
    write_table(employers, f"{model_path}/employers")


def score(new_cases: DataFrame, model_path: str) -> DataFrame:
    """Add the discard ``risk``, using only the case's first entry."""
    overall, states, employers = (
        new_cases.sparkSession.read.parquet(f"{model_path}/{name}")
        for name in ("overall", "states", "employers")
    )
    rate = F.coalesce("state_rate", F.lit(overall.first().rate))
    odds = rate / (1 - rate) * F.coalesce("employer_factor", F.lit(1.0))
    with_state_rate = lookup_materialized(new_cases, states, ["first_state"])
    enriched = lookup_materialized(with_state_rate, employers, ["employer_id"])
    return enriched.select(*new_cases.columns, (odds / (1 + odds)).alias("risk"))
