"""Logistic regression on low-cardinality categorical features, such as state and hour of day.

Feature hashing maps categories to a fixed-size vector, so scoring needs no join. Avoid
high-cardinality columns such as ids, because hash collisions would make them share weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.sources.scratch import materialize


def train(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    num_features: int,
    prior_weight: float,
) -> LogisticRegressionModel:
    """Fit a model to the boolean ``label_col``. ``prior_weight`` regularizes rare categories.

    Identical examples are aggregated into weighted rows first, so the optimizer scans fewer rows.
    One all-null example per class keeps the fit well defined when a class is absent.
    """
    counts = examples.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).count()
    placeholders = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    weighted_examples = materialize(
        counts.unionByName(placeholders, allowMissingColumns=True)
    )
    total_weight = weighted_examples.agg(F.sum("count")).first()[0]
    regression = LogisticRegression(
        weightCol="count",
        regParam=prior_weight / total_weight,
        standardization=False,
        maxIter=20,
        tol=1e-4,
    )
    return regression.fit(_hash_features(weighted_examples, feature_cols, num_features))


def score(
    model: LogisticRegressionModel, df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add the ``probability`` of the positive class."""
    scored = model.transform(_hash_features(df, feature_cols, model.numFeatures))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _hash_features(
    df: DataFrame, feature_cols: Sequence[str], num_features: int
) -> DataFrame:
    input_cols = list(feature_cols)
    hasher = FeatureHasher(
        inputCols=input_cols,
        categoricalCols=input_cols,
        numFeatures=num_features,
        outputCol="features",
    )
    return hasher.transform(df)
