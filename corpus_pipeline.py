"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage consumes the full output of the previous one. Null text is treated as empty, other columns
are nullable, columns outside the document schema are dropped, and empty input gives empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm import corpus, decontamination, line_dedup, mixing, quality, simhash
from casewatch.llm.queries import SOURCE_WEIGHTS, read
from casewatch.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    scored = quality.score_quality(docs, quality.fit_quality_model(docs))
    return scored.filter("keep").select(DOCUMENT_COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more rows and recompute ``n_chars``. No rows are dropped."""
    cleaned = line_dedup.dedup_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest ID in each near-duplicate group."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return simhash.deduplicate_by_group(docs, simhash.find_near_duplicate_groups(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark table in ``sf_dir``."""
    flagged = decontamination.detect_contamination(
        docs, read(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row up to three times, indexed by ``copy``."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return mixing.apply_mix(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = corpus.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "--data", required=True, help="folder with the documents and the benchmark"
    )
    parser.add_argument("--output", required=True, help="folder to write")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
