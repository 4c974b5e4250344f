"""A pair of character n-gram language models, trained and applied with built-in Spark functions.

Each is a variable-order Markov model. A character is predicted from increasingly long contexts,
interpolating each estimate with the lower-order one (Witten and Bell, 1991), as long as the context
meets a minimum count. Counts are stored in DataFrames, so the models scale with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.corpus import materialize
from casewatch.operators.skew import lookup, lookup_materialized

CLASSES = ("accepted", "rejected")

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# Ids and dates give contexts many random continuations, so weight the lower-order estimate heavily.
SMOOTHING = 16


@dataclass(frozen=True)
class NgramModelPair:
    """Per-class counts of each ``gram``, and of each ``context`` and its distinct continuations."""

    grams: DataFrame
    contexts: DataFrame
    order: int
    min_count: int


def count_ngrams(examples: DataFrame, order: int, min_count: int) -> NgramModelPair:
    """Train both models on rows of ``text`` and ``accepted``, with contexts up to ``order``."""
    longest_counts = (
        examples.select(_extract_longest_ngrams(order), "accepted")
        .groupBy("longest")
        .agg(
            F.expr("count_if(accepted) AS accepted"),
            F.expr("count_if(NOT accepted) AS rejected"),
        )
    )
    totals = [F.sum(label).alias(label) for label in CLASSES]
    grams = materialize(
        _explode_suffixes(longest_counts, order).groupBy("gram", "context").agg(*totals)
    )
    contexts = grams.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in CLASSES),
        *(F.count_if(F.col(label) > 0).alias(f"{label}_sequels") for label in CLASSES),
    )
    return NgramModelPair(
        grams.drop("context"), materialize(contexts), order, min_count
    )


def compute_log_likelihood_ratios(
    texts: DataFrame, models: NgramModelPair
) -> DataFrame:
    """Return the mean per-character log-likelihood ratio (``log_ratio``) of each distinct ``text``.

    The end marker counts as a character. The ratio is positive when the accepted model fits better.
    Each distinct n-gram is scored only once.
    """
    occurrences = texts.select("text", _extract_longest_ngrams(models.order))
    suffixes = _explode_suffixes(occurrences.select("longest").distinct(), models.order)
    suffix_counts = lookup_materialized(
        lookup_materialized(suffixes, models.grams, ["gram"]),
        models.contexts,
        ["context"],
    )
    count_cols = [
        f"{label}{suffix}" for label in CLASSES for suffix in ("", "_total", "_sequels")
    ]
    p_accepted, p_rejected = (
        _interpolated_probability(label, models.min_count) for label in CLASSES
    )
    ratios = (
        suffix_counts.groupBy("longest").agg(
            F.sort_array(F.collect_list(F.struct("order", *count_cols))).alias("orders")
        )
        # Decimal sums do not depend on row order, which keeps the result deterministic.
        .select(
            "longest",
            F.log(p_accepted / p_rejected).cast("decimal(8, 5)").alias("ratio"),
        )
    )
    mean_ratio = F.sum("ratio").cast("double") / F.count("*")
    return (
        lookup(occurrences, ratios, ["longest"])
        .groupBy("text")
        .agg(mean_ratio.alias("log_ratio"))
    )


def _extract_longest_ngrams(order: int) -> Column:
    """Extract all n-grams of length ``order + 1`` in one pass, using a regex lookahead."""
    padded = F.concat(F.lit(_START * order), "text", F.lit(_END))
    grams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    return F.explode(grams).alias("longest")


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each ``longest`` n-gram into one row per suffix, including the n-gram itself."""
    return (
        ngrams.withColumn("order", F.explode(F.lit(list(range(order + 1)))))
        .withColumn("gram", F.right("longest", F.col("order") + 1))
        .withColumn("context", F.left("gram", "order"))
    )


def _interpolated_probability(label: str, min_count: int) -> Column:
    def interpolate(lower_order_prob: Column, counts: Column) -> Column:
        total = counts[f"{label}_total"]
        backoff_weight = SMOOTHING * counts[f"{label}_sequels"]
        smoothed = (F.zeroifnull(counts[label]) + backoff_weight * lower_order_prob) / (
            total + backoff_weight
        )
        return F.when(total >= min_count, smoothed).otherwise(lower_order_prob)

    return F.aggregate("orders", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)
