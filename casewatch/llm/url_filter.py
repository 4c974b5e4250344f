"""Allow or block pages by URL, using only built-in Spark functions.

Matching rules take precedence. Other URLs are classified by the likelihood ratio of two character
n-gram models, trained on accepted and rejected URLs. Every step reads ``url``, passes other columns
through and overwrites those that share a name with its outputs. Duplicate rows get the same verdict.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm import markov
from casewatch.llm.corpus import require, materialize, temp_column_name
from casewatch.operators.skew import lookup

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5
_BINS_PER_UNIT = 200


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or any subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Character n-gram models and the calibration of their log-likelihood ratio.

    ``cuts`` holds the bin boundaries and ``chances`` the acceptance probability of each bin.
    """

    characters: markov.NgramModelPair
    cuts: Sequence[float]
    chances: Sequence[float]


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://``, with A-Z lowercased, and the path runs from there to the
    query or fragment. Both are empty without ``://``. Ties in rule length go to the first rule.
    """
    require(
        {
            "verdicts allow or block": all(
                rule.verdict in (ALLOW, BLOCK) for rule in rules
            )
        }
    )
    host, path = F.col("host"), F.col("path")
    match_type = "struct<rule: string, verdict: string>"

    def match_rule(rule: UrlRule) -> Column:
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            matches, F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(*map(match_rule, longest_first), F.lit(None)).cast(
        match_type
    )
    parsed = pages.withColumns({"host": _extract_host(), "path": _extract_url_part(2)})
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def fit_url_model(
    examples: DataFrame, *, order: int = 5, min_count: int = 10
) -> UrlModel:
    """Fit the URL model on the rows whose ``verdict`` is allow or block.

    URLs are deduplicated per verdict. One fifth is held out to calibrate the ratio on unseen URLs;
    the final models are then fitted on all of them. If the examples have only one verdict, every
    URL gets that verdict. If there are no examples, every URL is allowed.
    """
    require({"order >= 0": order >= 0, "min_count >= 1": min_count >= 1})
    labelled = materialize(
        examples.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            _normalize_url().alias("text"),
            (F.col("verdict") == ALLOW).alias("accepted"),
        )
        .distinct()
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    initial_models = markov.count_ngrams(labelled.filter(~is_holdout), order, min_count)
    ratios = markov.compute_log_likelihood_ratios(
        labelled.filter(is_holdout).select("text").distinct(), initial_models
    )
    # The per-character ratio has a small range, which bounds the size of this histogram.
    histogram = (
        labelled.join(ratios, "text")
        .groupBy(F.floor(F.col("log_ratio") * _BINS_PER_UNIT) / _BINS_PER_UNIT)
        .agg(F.count_if("accepted"), F.count("*"))
    )
    # A pseudo-count on each side of zero acts as a prior when the holdout set is small.
    classes = [
        int(accepted)
        for (accepted,) in labelled.select("accepted").distinct().collect()
    ]
    prior_bins = [
        (-1 / _BINS_PER_UNIT, min(classes, default=1), 1),
        (0.0, max(classes, default=1), 1),
    ]
    calibration = _calibrate([*map(tuple, histogram.collect()), *prior_bins])
    return UrlModel(markov.count_ngrams(labelled, order, min_count), *calibration)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules`` and fall back to the model's ``verdict`` where no rule matches.

    Also adds each URL's ``log_ratio`` and ``acceptance``, the calibrated probability that it
    would be allowed. The model allows a URL if its ``acceptance`` is at least ``threshold``.
    """
    url_key = temp_column_name()
    distinct_urls = materialize(pages.select(_normalize_url().alias("text")).distinct())
    ratios = markov.compute_log_likelihood_ratios(
        distinct_urls, model.characters
    ).withColumnRenamed("text", url_key)
    with_rules = apply_rules(pages.drop("log_ratio"), rules).withColumn(
        url_key, _normalize_url()
    )
    lower_cuts = F.filter(
        F.lit([*model.cuts, math.inf]), lambda cut: cut <= F.col("log_ratio")
    )
    acceptance = F.get(F.lit(list(model.chances)), F.size(lower_cuts))
    verdict = F.coalesce(
        "verdict", F.when(acceptance >= threshold, ALLOW).otherwise(BLOCK)
    )
    scored = lookup(with_rules, ratios, [url_key]).drop(url_key)
    return scored.withColumns({"acceptance": acceptance, "verdict": verdict})


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), _URL_PATTERN, group
    )


def _extract_host() -> Column:
    return F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def _normalize_url() -> Column:
    """Return host and path as the model input. Schemes and tracking parameters carry no signal."""
    return F.concat(_extract_host(), _extract_url_part(2))


def _calibrate(
    histogram: Sequence[tuple[float, int, int]],
) -> tuple[list[float], list[float]]:
    """Fit isotonic regression to ``(ratio, accepted, total)`` bins by pooling adjacent violators."""
    pools = []
    for ratio, accepted, count in sorted(histogram):
        while pools and (
            pools[-1][0] == ratio or pools[-1][1] / pools[-1][2] >= accepted / count
        ):
            ratio, prev_accepted, prev_count = pools.pop()
            accepted, count = accepted + prev_accepted, count + prev_count
        pools.append((ratio, accepted, count))
    return [ratio for ratio, _, _ in pools[1:]], [
        accepted / count for _, accepted, count in pools
    ]
