"""Cluster employers into segments with similar case outcomes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.sources.scratch import materialize
from casewatch.sources.tables import create_local_table

SHARE_COLUMNS = ("discarded_share", "finished_share", "slow_share")
_GRID_STEPS = 50


def compute_employer_outcomes(
    lifecycles: DataFrame,
    min_cases: int = 5,
    slow_threshold: timedelta = timedelta(days=7),
) -> DataFrame:
    """Compute the discarded, finished and slow shares per employer with at least ``min_cases``."""
    is_slow = clock.micros_between("first_at", "last_at") > clock.length(slow_threshold)
    return (
        lifecycles.groupBy("employer_id")
        .agg(
            F.expr("count(*) AS case_count"),
            F.expr("count_if(discarded) / count(*) AS discarded_share"),
            F.expr("count(finished_at) / count(*) AS finished_share"),
            (F.count_if(is_slow) / F.count("*")).alias("slow_share"),
        )
        .filter(F.col("case_count") >= min_cases)
    )


def fit_segment_centroids(
    outcomes: DataFrame, num_segments: int = 4, restarts: int = 3
) -> DataFrame:
    """Return up to ``num_segments`` k-means centroids of the shares, numbered in ascending order.

    Employers are first binned on a fine grid. Its size is fixed, so the cost per iteration does not
    grow with the data, and sorting it makes the result independent of the input partitioning.
    """
    cell = F.array(
        *(F.round(F.col(name) * _GRID_STEPS) / _GRID_STEPS for name in SHARE_COLUMNS)
    )
    grid = materialize(
        outcomes.groupBy(cell.alias("cell"))
        .count()
        .coalesce(1)
        .sortWithinPartitions("cell")
    )
    points = grid.select(array_to_vector("cell").alias("features"), "count")
    centroids = []
    if not grid.isEmpty():
        models = [
            KMeans(k=num_segments, weightCol="count", seed=seed, tol=0.002).fit(points)
            for seed in range(restarts)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    schema = ", ".join(["segment int", *(f"{name} double" for name in SHARE_COLUMNS)])
    rows = [(segment, *centroid) for segment, centroid in enumerate(centroids)]
    return create_local_table(outcomes.sparkSession, rows, schema)


def assign_segments(outcomes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest centroid."""
    squared_distance = " + ".join(
        f"pow({name} - centre.{name}, 2)" for name in SHARE_COLUMNS
    )
    distances = f"transform(centres, centre -> struct({squared_distance}, centre.segment AS segment))"
    centroid_array = centroids.selectExpr("collect_list(struct(*))").scalar()
    return outcomes.withColumn("centres", centroid_array).selectExpr(
        *outcomes.columns, f"array_min({distances}).segment AS segment"
    )
