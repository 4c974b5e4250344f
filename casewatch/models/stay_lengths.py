"""Predict how long a case will stay in the state it has just entered.

Durations range from milliseconds to weeks, so error is measured on a log scale, where the median is
the best predictor. The model is a rollup of medians: by state and case maturity, by state, and
overall. A prediction uses the most specific level that has enough samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.clock import SECOND
from casewatch.operators.skew import lookup_materialized
from casewatch.schemas import Table
from casewatch.sources.tables import read_table, write_table

STAY_MEDIANS = Table(
    "stay_medians", {"state": "string", "maturity": "int", "seconds": "double"}
)
_MIN_STAYS = 10
# Buckets: first entry, early entries, the rest of a typical lifecycle, and looping cases.
_MATURITY_BUCKET = (
    "CASE WHEN step = 1 THEN 0 WHEN step < 4 THEN 1 WHEN step < 16 THEN 2 ELSE 3 END"
)


def train(closed_stays: DataFrame, model_path: str) -> None:
    """Compute and save the median stay durations."""
    medians = (
        closed_stays.selectExpr(
            "state", f"{_MATURITY_BUCKET} AS maturity", "length_micros"
        )
        .rollup("state", "maturity")
        .agg(
            F.expr("count(*) AS stays"),
            F.expr(
                f"percentile_approx(length_micros, 0.5, 1000) / {SECOND} AS seconds"
            ),
        )
        .filter(f"maturity IS NULL OR stays >= {_MIN_STAYS}")
    )
    write_table(medians, model_path)


def score(stays: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_seconds``, based on the entry's state and the number of preceding entries."""
    medians = read_table(stays.sparkSession, STAY_MEDIANS, model_path)
    bucket_medians = medians.withColumnRenamed("seconds", "specific")
    state_medians = medians.filter("maturity IS NULL").selectExpr(
        "state", "seconds AS by_state"
    )
    overall_median = medians.filter("state IS NULL").agg(F.max("seconds")).scalar()
    with_bucket_median = lookup_materialized(
        stays.withColumn("maturity", F.expr(_MATURITY_BUCKET)),
        bucket_medians,
        ["state", "maturity"],
    )
    prediction = F.coalesce("specific", "by_state", overall_median, F.lit(0.0))
    return lookup_materialized(with_bucket_median, state_medians, ["state"]).select(
        *stays.columns, prediction.alias("predicted_seconds")
    )
