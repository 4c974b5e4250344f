"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Frequent words are assigned IDs by frequency rank, and adjacent ID pairs are counted in
``pair_tiles``. The frequent pairs are then ranked and replace the IDs. Two overlapping n-grams form
an (n + 1)-gram, so the same step counts every length. A phrase is never more frequent than its
subphrases, so pruning shrinks the corpus at each step without losing any frequent phrase.

Counts are pre-aggregated within each task before the shuffle and then summed by pair, so hot words
and dominant languages don't cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm import corpus
from casewatch.llm.byte_words import (
    UPPER_CASE,
    from_list_array,
    parent_indices,
    split_on_spaces,
)
from casewatch.llm.id_sequences import (
    GAP,
    EncodedBatch,
    find_adjacent_pairs,
    rank_by_frequency,
    renumber,
)
from casewatch.llm.pair_tiles import count_pairs
from casewatch.operators.ordered import prepare_ordered_rows, sum_before
from casewatch.operators.skew import lookup, lookup_materialized

UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    UPPER_CASE + b"\t" + _PHRASE_DELIMITERS,
    UPPER_CASE.lower() + b" " + b"." * len(_PHRASE_DELIMITERS),
)
# ``heads[i]`` is the count of the prefix of ``i + 1`` words, and ``tails[i]`` is the count of the
# suffix that omits the first ``i`` words.
_WEAKEST_SPLIT_SQL = """
    array_min(transform(sequence(1, size(heads) - 1), k -> struct(
        cast(count AS decimal(19)) * n * 1000 div (cast(heads[k - 1] AS decimal(19)) * tails[k])
            AS score,
        k, heads[k - 1] AS l, tails[k] AS r)))
"""


def mine_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    nested_percent: int = 100,
    tile_bits: int = 8,
    head_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each ``phrase`` of 2 to ``max_words`` words seen ``min_count`` or more times per ``lang``.

    Texts are ASCII-lowercased, split into segments at punctuation and line breaks, and tokenized on
    spaces and tabs. ``a`` is the phrase count within segments, including overlaps, and ``n`` is the
    language's total word count. Each split of a phrase gives two parts with counts ``l`` and ``r``
    and a ``score`` of ``floor(1000 * a * n / (l * r))``. The lowest-scoring split is used, with ties
    going to the first. A phrase is dropped if a longer frequent phrase accounts for at least
    ``nested_percent`` percent of its occurrences.

    A null language defaults to ``und``, and null or empty texts have no words. Duplicate rows are
    counted. IDs and other columns are ignored.

    ``head_bytes`` limits how much of a dictionary is broadcast, and ``tile_bits`` sets the side
    length of a tile. Neither affects the result.
    """
    corpus.require(
        {
            "a positive count": min_count > 0,
            "phrases of 2 words or more": max_words >= 2,
            "1 to 15 tile bits": 1 <= tile_bits <= 15,
        }
    )
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).cast(
        "binary"
    )
    sequences = docs.select(lang.alias("lang"), corpus.text_bytes().alias("text"))
    frequent_words, lang_totals = _count_words(sequences, min_count)
    levels = [rank_by_frequency(frequent_words)]
    encode_batch = _words
    for _ in range(max_words - 1):
        sequences = renumber(sequences, encode_batch, levels[-1], head_bytes)
        encode_batch = _encode_pairs
        levels.append(
            rank_by_frequency(_count_frequent_pairs(sequences, min_count, tile_bits))
        )

    phrases = levels[0].selectExpr(
        "id",
        "lang",
        "word AS phrase",
        "word",
        "array(count) AS heads",
        "array(count) AS tails",
    )
    phrase_dfs = []
    for level, next_level in zip(levels[1:], [*levels[2:], None], strict=True):
        phrases = _expand_pairs_to_phrases(level, phrases)
        phrase_dfs.append(
            phrases
            if next_level is None
            else _drop_nested_phrases(phrases, next_level, nested_percent)
        )
    with_totals = lookup_materialized(
        corpus.union(phrase_dfs), lang_totals, ["lang"], "inner"
    )
    return with_totals.withColumn("cut", F.expr(_WEAKEST_SPLIT_SQL)).selectExpr(
        "lang", "phrase", "count AS a", "cut.l", "cut.r", "n", "cut.score"
    )


def rank_top_phrases(phrases: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top phrases with their ``rank``, by score, count, then UTF-8 bytes."""
    sort_keys = {"weakness": -F.col("score"), "rarity": -F.col("a")}
    ordered = prepare_ordered_rows(
        phrases.withColumns(sort_keys), ["lang"], [*sort_keys, "phrase"]
    )
    ranked = ordered.scan(rank=sum_before(F.lit(1))).rows.withColumn(
        "rank", F.col("rank") + 1
    )
    return ranked.filter(F.col("rank") <= per_language).drop(*sort_keys)


def _words(batch: pa.RecordBatch) -> EncodedBatch:
    """Tokenize and dictionary-encode a batch, using ``<word> <language>`` as the key."""
    texts = (
        text.translate(_NORMALIZATION_TABLE) + b"."
        for text in batch["text"].to_pylist()
    )
    words, offsets = split_on_spaces([text.replace(b".", b" . ") for text in texts])
    words = words.dictionary_encode()
    langs = batch["lang"].dictionary_encode()
    word_codes = words.indices.to_numpy()
    is_word = word_codes != pc.index(words.dictionary, b".").as_py()
    lang_codes = langs.indices.to_numpy().astype(np.int64)[parent_indices(offsets)]
    composite_keys = pa.array(
        (lang_codes << 32 | word_codes)[is_word]
    ).dictionary_encode()
    key_lang_codes, key_word_codes = np.divmod(
        composite_keys.dictionary.to_numpy(), 1 << 32
    )
    key_parts = words.dictionary.take(key_word_codes).cast(
        pa.binary()
    ), langs.dictionary.take(key_lang_codes)
    indexes = np.full(len(words), GAP)
    indexes[is_word] = composite_keys.indices.to_numpy()
    return EncodedBatch(pc.binary_join_element_wise(*key_parts, b" "), indexes, offsets)


def _encode_pairs(batch: pa.RecordBatch) -> EncodedBatch:
    ids, offsets = from_list_array(batch["ids"])
    pair_starts = find_adjacent_pairs(ids)
    pairs = _pair_keys(ids[pair_starts], ids[pair_starts + 1]).dictionary_encode()
    indexes = np.full(len(ids), GAP)
    indexes[pair_starts] = pairs.indices.to_numpy()
    return EncodedBatch(pairs.dictionary, indexes, offsets)


def _pair_keys(left: pa.Array, right: pa.Array) -> pa.Array:
    """Pack both IDs as little-endian bytes. Small big-endian values collide in Arrow's hash."""
    packed = pa.py_buffer(np.column_stack([left, right]).astype("<i8").tobytes())
    return pa.Array.from_buffers(pa.binary(16), len(left), [None, packed]).cast(
        pa.binary()
    )


def _count_words(texts: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Return the frequent words and the total word count ``n`` per language."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoded = _words(batch)
        yield encoded.keys, np.bincount(encoded.indexes[encoded.indexes != GAP])

    partial_counts = corpus.map_batches(texts, count_batch, "key binary, count bigint")
    word_counts = corpus.materialize(
        partial_counts.groupBy("key").agg(F.expr("sum(count) AS count"))
    ).selectExpr(
        "*",
        "substring_index(string(key), ' ', 1) AS word",
        "string(substr(key, octet_length(word) + 2)) AS lang",
    )
    lang_totals = word_counts.groupBy("lang").agg(F.expr("sum(count) AS n"))
    return word_counts.filter(F.col("count") >= min_count), corpus.materialize(
        lang_totals
    )


def _count_frequent_pairs(
    sequences: DataFrame, min_count: int, tile_bits: int
) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids, _ = from_list_array(batch["ids"])
        pair_starts = find_adjacent_pairs(ids)
        yield count_pairs(ids[pair_starts], ids[pair_starts + 1], tile_bits)

    return (
        corpus.map_batches(
            sequences, count_batch, "left bigint, right bigint, count bigint"
        )
        .groupBy("left", "right")
        .agg(F.expr("sum(count) AS count"))
        .filter(F.col("count") >= min_count)
        .withColumn("key", F.arrow_udf(_pair_keys, "binary")("left", "right"))
    )


@corpus.settled
def _expand_pairs_to_phrases(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Join each pair to its two subphrases to get its text and its prefix and suffix counts."""
    prefixes = shorter.selectExpr("id AS `left`", "lang", "phrase", "heads")
    suffixes = shorter.selectExpr("id AS `right`", "word", "tails")
    with_prefixes = lookup(
        pairs, prefixes, ["left"], "inner", table_is_stored=True, rows_are_stored=True
    )
    return lookup_materialized(with_prefixes, suffixes, ["right"], "inner").selectExpr(
        "id",
        "lang",
        "count",
        "phrase || ' ' || word AS phrase",
        "word",
        "array_append(heads, count) AS heads",
        "array_prepend(tails, count) AS tails",
    )


def _drop_nested_phrases(
    phrases: DataFrame, next_level: DataFrame, nested_percent: int
) -> DataFrame:
    """Drop phrases for which a longer phrase accounts for at least ``nested_percent`` of the count.

    Checking the next level is enough: if any longer phrase qualifies, so does a one-word extension.
    """
    subphrases = next_level.select(
        F.explode(F.array("left", "right")).alias("id"), "count"
    )
    max_nested_counts = subphrases.groupBy("id").agg(F.expr("max(count) AS nested"))
    is_nested = 100 * F.col("nested") >= nested_percent * F.col("count")
    return (
        phrases.join(max_nested_counts, "id", "left")
        .filter(~is_nested.eqNullSafe(True))
        .drop("nested")
    )
