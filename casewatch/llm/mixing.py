"""Mix sources to target weights using systematic sampling.

All documents in a source have the same expected number of copies. The cumulative sum of those
values, shifted by one random offset, assigns each document an interval, and the document is sampled
once per integer in that interval. Documents are sorted by size, so a source deviates from its
target by less than its longest document. Independent sampling would deviate far more.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.columns import div
from casewatch.llm import corpus
from casewatch.llm.corpus import KEY
from casewatch.operators.ordered import prepare_ordered_rows, sum_before
from casewatch.operators.skew import lookup

# Adds ``weight`` to a table with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Expected copies are multiples of 1 / _FIXED_POINT_SCALE, so their sums are exact in any order.
_FIXED_POINT_SCALE = 1 << 24
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key matches the null source."""
    corpus.require({"weights >= 0": min([default, *weights.values()]) >= 0})

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with null last."""
    corpus.require({"weights >= 0": min(cycle) >= 0})

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = (
            prepare_ordered_rows(sources, [], ["stratum"])
            .scan(turn=sum_before(F.lit(1)))
            .rows
        )
        weight = F.get(
            F.lit([float(w) for w in cycle]), (F.col("turn") % len(cycle)).cast("int")
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A document's ``size`` is its word count. The budget, ``share`` of all words, is allocated to
    sources by weight. Each ``target`` is capped at ``max_copies`` times its ``source_size``, and
    the excess is redistributed to other sources. Null is treated as a regular source. A source with
    no words or zero weight contributes nothing. The plan is deterministic for a given ``seed``.

    Rows with the same id, text and source share one plan row, with their count in ``n_rows``. Each
    has its own sampling interval, and ``copies`` is their total; see ``copies_per_row``.
    """
    corpus.require({"share >= 0": share >= 0, "max_copies >= 1": max_copies >= 1})
    word_count = F.regexp_count(
        corpus.text_bytes().cast("string"), F.lit(_WORD_PATTERN)
    ).cast("bigint")
    keyed_docs = corpus.select_with_key(
        docs, doc_id=F.col("doc_id"), stratum=_stratum_key(), size=word_count
    )
    doc_sizes = corpus.materialize(
        keyed_docs.groupBy(*keyed_docs.columns).agg(F.count("*").alias("n_rows"))
    )
    sources = doc_sizes.groupBy("stratum").agg(
        F.expr("sum(size * n_rows) AS source_size")
    )
    sources = sources.withColumn(
        "source", F.expr("if(stratum = '1', NULL, substr(stratum, 2))")
    )
    targets = _with_targets(corpus.materialize(weights(sources)), share, max_copies)

    sampling_rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(max_copies)
    )
    scaled_rate = F.rint(sampling_rate * _FIXED_POINT_SCALE).cast("bigint")
    with_expected = lookup(
        doc_sizes, targets, ["stratum"], rows_are_stored=True
    ).withColumns(
        {
            "expected": scaled_rate * F.col("n_rows"),
            "draw": F.xxhash64(F.lit(seed), *KEY),
        }
    )
    ordered = prepare_ordered_rows(with_expected, ["stratum"], ["size", "draw", *KEY])
    start = F.col("before") + F.pmod(
        F.xxhash64(F.lit(seed), "stratum"), F.lit(_FIXED_POINT_SCALE)
    )
    copies = div(
        start % _FIXED_POINT_SCALE + F.col("expected"), _FIXED_POINT_SCALE
    ).alias("copies")
    return ordered.scan(before=sum_before("expected")).rows.select(
        *KEY,
        "stratum",
        "doc_id",
        "source",
        "n_rows",
        "size",
        "source_size",
        "target",
        copies,
    )


def copies_per_row(copies: Column, n_rows: Column, row_index: Column) -> Column:
    """Split ``copies`` evenly over duplicate rows; return the count for 0-based ``row_index``."""
    return div(copies + row_index, n_rows)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to the plan, adding a 1-based ``copy`` number."""
    copy_expr = "struct(copies, n_rows) AS copy"
    copies = corpus.materialize(
        plan.filter("copies > 0").selectExpr(*KEY, "stratum", copy_expr)
    )
    joined = corpus.join_results(docs, copies, stratum=_stratum_key())
    parts = [joined.filter("copy.n_rows = 1").withColumn("copy", F.col("copy.copies"))]
    if not copies.filter("copy.n_rows > 1").isEmpty():
        parts.append(
            _distribute_copies_over_duplicates(joined.filter("copy.n_rows > 1"))
        )
    return corpus.union(parts).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copy"))
    )


def _distribute_copies_over_duplicates(duplicates: DataFrame) -> DataFrame:
    rows = corpus.select_with_key(
        duplicates,
        stratum=_stratum_key(),
        row=F.struct("*"),
        place=F.monotonically_increasing_id(),
    )
    numbered = (
        prepare_ordered_rows(rows, [*KEY, "stratum"], ["place"])
        .scan(nth=sum_before(F.lit(1)))
        .rows
    )
    row_copies = copies_per_row(
        F.col("row.copy.copies"), F.col("row.copy.n_rows"), F.col("nth")
    )
    allocated = numbered.filter(row_copies > 0).withColumn(
        "row", F.col("row").withField("copy", row_copies)
    )
    return allocated.select("row.*")


def _stratum_key() -> Column:
    """Encode the source as a non-null key that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = weight * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        next_level = (
            (total_words * share - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            )
        level = next_level
