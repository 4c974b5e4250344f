"""Run the corpus operators with production settings on a directory with one file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm import (
    collocations,
    decontamination,
    html_extraction,
    lexical_search,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
    suffix_dedup,
    tokens,
    toxicity,
    url_filter,
)
from casewatch.llm.starter_pages import generate_seed_pages
from casewatch.llm.url_filter import ALLOW, BLOCK, UrlRule

SOURCE_WEIGHTS = mixing.round_robin_weights([1, 2, 3])
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Reference implementation of ``deduplicated_lines`` in DuckDB SQL.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

# Brute-force reference for ``benchmark_matches``: scores every document against every item.
BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS asks, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), counts AS (
    SELECT asks, id, term, count(*) AS tf
    FROM (SELECT asks, id, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY asks, id, term
), whole AS (
    SELECT count(DISTINCT id) AS n_docs, sum(tf) AS n_terms FROM counts WHERE NOT asks
), held AS (
    SELECT id, term, tf,
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w,
        75 + 25 * sum(tf) OVER (PARTITION BY id) * n_docs // n_terms AS m
    FROM counts, whole WHERE NOT asks
), scored AS (
    SELECT q.id AS item_id, d.id AS doc_id,
        sum(q.tf * w::BIGINT * (1000000000 * d.tf // (1000 * d.tf + 12 * m)))::BIGINT AS score
    FROM counts q JOIN held d USING (term) WHERE q.asks GROUP BY q.id, d.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""

# Brute-force reference for ``top_phrases``: counts every n-gram in every text segment.
TOP_PHRASES_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), frequent AS (
    SELECT lang, words[i:i + size - 1] AS span, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS i FROM pieces), range(1, 6) sizes(size)
    WHERE i + size - 1 <= len(words) GROUP BY lang, span HAVING f >= 100
), inner_spans AS (
    SELECT lang, span[i:j] AS span, f FROM frequent, range(1, 6) s(i), range(1, 6) e(j)
    WHERE i < j AND j <= len(span) AND j - i + 1 < len(span)
), cuts AS (
    SELECT *, span[:k] AS head, span[k + 1:] AS tail
    FROM (SELECT * FROM frequent EXCEPT SELECT * FROM inner_spans), range(1, 5) places(k)
    WHERE k < len(span)
), scored AS (
    SELECT c.lang, array_to_string(c.span, ' ') AS phrase, c.f AS a, h.f AS l, t.f AS r, n,
        (1000 * c.f::HUGEINT * n // (h.f::HUGEINT * t.f))::BIGINT AS score
    FROM cuts c
    JOIN frequent h ON h.lang = c.lang AND h.span = c.head
    JOIN frequent t ON t.lang = c.lang AND t.span = c.tail
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) s ON s.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.span ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    model = html_extraction.fit_content_model(generate_seed_pages(spark))
    extracted_df = html_extraction.extract_main_text(
        read(spark, data_dir, "pages"), model
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return per-document counts and checksums."""
    deduped_df = line_dedup.dedup_lines(read(spark, data_dir, "documents"))
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan_df = mixing.plan_mix(read(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    exploded_df = plan_df.selectExpr("*", "explode(sequence(0, n_rows - 1)) AS nth")
    sampled_words = F.col("size") * mixing.copies_per_row(
        F.col("copies"), F.col("n_rows"), F.col("nth")
    )
    return exploded_df.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking at Hamming distance <= 3."""
    groups_df = simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100-byte substrings, keeping the first, and return per-document stats."""
    deduped_df = suffix_dedup.remove_duplicate_substrings(
        read(spark, data_dir, "documents")
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and ``keep`` flag."""
    docs_df = read(spark, data_dir, "documents")
    scored_df = quality.score_quality(docs_df, quality.fit_quality_model(docs_df))
    return scored_df.select("doc_id", "score", "keep")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for 20% of the ids are held out from training."""
    docs_df = read(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity_model(
        docs_df, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = toxicity.score_toxicity(docs_df, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on the rule matches."""
    pages_df = read(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(url_filter.apply_rules(pages_df, URL_RULES))
    return url_filter.classify_urls(pages_df, URL_RULES, model).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching item ids."""
    docs_df = read(spark, data_dir, "documents")
    benchmark_df = read(spark, data_dir, "benchmark")
    contamination_df = decontamination.detect_contamination(docs_df, benchmark_df)
    return contamination_df.select("doc_id", "contaminated", "overlap", "item_ids")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs_df = read(spark, data_dir, "documents")
    benchmark_df = read(spark, data_dir, "benchmark")
    return lexical_search.search(docs_df, benchmark_df)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = tokens.Vocabulary(
        f"{vocab_dir}/word_bpe_49k.json", end_id=1, by_word=True
    )
    chunks_df = tokens.tokenize(read(spark, data_dir, "documents"), vocabulary)
    return packing.pack_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 frequent phrases per language, ranked by collocation strength."""
    phrases_df = collocations.mine_phrases(read(spark, data_dir, "documents"))
    ranked_df = collocations.rank_top_phrases(phrases_df, per_language=2000)
    return ranked_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
