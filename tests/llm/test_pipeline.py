"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from casewatch.llm.corpus import materialize
from casewatch.sources.tables import create_local_table
from tests.llm.made_up import make_documents, make_edge_case_documents, prose
from tests.support.results import collect_rows

BENCHMARK_TEXT = prose("item", 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark = create_local_table(
        spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(path / "benchmark.parquet"))
    make_documents(spark, []).write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_each_stage_removes_only_the_content_it_targets(spark, folder):
    texts = {i: f"{prose(i)}\nShare this page." for i in range(100)}
    # Synthetic low-quality documents.
    texts |= {100 + i: prose(-i).replace(" ", "### ") for i in range(8)}
    texts |= {108 + i: f"Buy{i} " * 90 for i in range(8)}
    texts |= {
        200: prose(5),
        201: prose(6).lower(),
        300: f"{prose(300)} {BENCHMARK_TEXT} {prose(301)}",
    }
    docs = make_documents(spark, texts, lambda doc_id: "ab"[doc_id % 2])
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs, folder))
        stage_outputs.append(collect_rows(docs))
    diffs_from_clean_ids = [
        {row["doc_id"] for row in rows} ^ set(range(100)) for rows in stage_outputs[:4]
    ]
    assert diffs_from_clean_ids == [{200, 201, 300}, {200, 201, 300}, {300}, set()]
    assert all(row["text"] == prose(row["doc_id"]) for row in stage_outputs[4])
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[4])
    assert Counter(row["source"] for row in stage_outputs[4]) == pytest.approx(
        {"a": 33.3, "b": 66.7}, abs=1
    )


@pytest.mark.parametrize(("stage", "n_rows"), [(0, 8), (1, 12), (2, 7), (3, 12)])
def test_stage_handles_edge_case_documents(spark, folder, stage, n_rows):
    rows = collect_rows(
        corpus_pipeline.STAGES[stage][1](spark, make_edge_case_documents(spark), folder)
    )
    assert len(rows) == n_rows and list(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS


def test_mix_sources_handles_edge_case_documents(spark, folder):
    mixed_df = corpus_pipeline.mix_sources(
        spark, make_edge_case_documents(spark), folder
    )
    assert sorted(row.copy for row in mixed_df.filter("doc_id = 2").collect()) == [
        1,
        2,
        3,
    ]


def test_handles_empty_input(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
