"""A bitmap semi-join that filters a wide table at scan time, without shuffling its rows.

Rows are identified by an integer key, such as a seq or an offset, and 64 consecutive keys share one
bitmap word. The bitmap is split into ranges with a bounded number of words. Each range is broadcast
separately, and its bounds let the scan skip files outside the range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.sources.scratch import materialize_with_metric

WORDS_SETTING = "spark.casewatch.bitmapWords"
DEFAULT_WORDS = 1 << 20

_RANKS_PER_RANGE = 20


@dataclass(frozen=True)
class Bitmap:
    """One key range. ``words`` encodes the key column ``number`` as ``_word`` and ``_bits``."""

    words: DataFrame
    number: str
    in_range: Column

    def keep(
        self, df: DataFrame, on: Sequence[str] = (), adding: Sequence[str] = ()
    ) -> DataFrame:
        """Return exactly the rows that match the bitmap on the key column and the ``on`` columns.

        The columns in ``adding`` are copied from the matching bitmap entry.
        """
        words = self.words.groupBy("_word", *on, *adding).agg(
            F.expr("bit_or(_bits) AS _bits")
        )
        return (
            df.filter(self.in_range)
            .withColumn("_word", F.shiftright(self.number, 6))
            .join(F.broadcast(words), ["_word", *on])
            .filter(f"getbit(_bits, int({self.number} & 63)) = 1")
            .drop("_word", "_bits")
        )


def build_bitmaps(keys_df: DataFrame, key_col: str) -> list[Bitmap]:
    """Build one or more bitmap ranges that together cover ``keys_df``, a materialized table."""
    other_cols = [name for name in keys_df.columns if name != key_col]
    bits = F.expr(f"bit_or(shiftleft(1L, int({key_col} & 63))) AS _bits")
    words = keys_df.groupBy(F.shiftright(key_col, 6).alias("_word"), *other_cols).agg(
        bits
    )
    max_words = int(keys_df.sparkSession.conf.get(WORDS_SETTING, str(DEFAULT_WORDS)))
    if keys_df.count() <= max_words:
        return [Bitmap(words, key_col, F.lit(True))]
    words, n_words = materialize_with_metric(words.orderBy("_word"), "count(*)")
    n_ranges = -(-n_words // max_words)
    fractions = [n / n_ranges for n in range(n_ranges)]
    quantiles = F.percentile_approx("_word", fractions, _RANKS_PER_RANGE * n_ranges)
    min_word, max_word, boundaries = words.agg(
        F.min("_word"), F.max("_word"), quantiles
    ).first()
    starts = {
        min_word,
        *(boundary for boundary in boundaries if min_word < boundary <= max_word),
    }
    return [
        Bitmap(
            words.filter(F.col("_word").between(start, end - 1)),
            key_col,
            F.col(key_col).between(start * 64, end * 64 - 1),
        )
        for start, end in pairwise([*sorted(starts), max_word + 1])
    ]
