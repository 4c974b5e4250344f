"""Tests for the weak-supervision label model and the quality scorer trained on its labels."""

import numpy as np
import pytest
from casewatch.llm.label_model import fit_label_model
from casewatch.llm.quality import (
    LABELLING_FUNCTIONS,
    Tokens,
    fit_quality_model,
    score_quality,
)
from tests.llm.made_up import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support.results import collect_rows


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.92, 0.97, 0.99])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.3, 0.7])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents(spark, [prose(i, 1 + i) for i in range(300)])
    model = fit_quality_model(docs, max_examples=100)
    assert score_quality(docs, model).filter("NOT keep").isEmpty()


def test_rejects_junk_but_keeps_prose_when_text_has_no_spaces(spark):
    # Synthetic junk and a synthetic Chinese sentence about the weather.
    junk_texts = ["x" * 5000, "@@@@####$$$$%%%%" * 200]
    clean_texts = ["今天天气很好，我们一起去公园散步，然后回家吃晚饭。" * 6, "Yes."]
    baseline_texts = [prose(i, 1 + i) for i in range(300)]
    docs = make_documents(spark, [*junk_texts, *clean_texts, *baseline_texts])
    rejected_df = score_quality(docs, fit_quality_model(docs)).filter("NOT keep")
    assert sorted(collect_by_id(rejected_df)) == [0, 1]
    holdout_df = score_quality(
        make_documents(spark, junk_texts),
        fit_quality_model(make_documents(spark, baseline_texts)),
    )
    assert holdout_df.filter("keep").isEmpty()


def test_labelling_function_metrics_match_reference():
    texts = [prose(1, 40), "", "BUY now!!! $$$ 50% off off off", "x" * 99, " a\nb  "]
    tokens = Tokens([text.encode() for text in texts])
    metrics = {
        labeller.name: labeller.measure(tokens) for labeller in LABELLING_FUNCTIONS
    }
    for i, words in enumerate(map(str.split, texts)):
        characters = "".join(words)
        n_words = max(len(words), 1)
        expected = {
            "letters": sum(map(str.isalpha, characters)) / max(len(characters), 1),
            "capitals": sum(map(str.isupper, characters)) / max(len(characters), 1),
            "shouts": sum("!" in word for word in words) / n_words,
            "word_length": abs(len(characters) / n_words - 6),
            "echoes": sum(map(str.__eq__, words, words[1:])) / n_words,
            "vocabulary": np.log(max(len(set(words)), 1)) / np.log(max(len(words), 2)),
        }
        assert {name: metrics[name][i] for name in expected} == pytest.approx(expected)


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_rows(score_quality(docs, fit_quality_model(docs)))
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows) == 12 and all(0 <= row["score"] <= 1 for row in rows)
    assert [rows_by_id[doc_id]["score"] for doc_id in (4, 5, 6)] == [0, 0, 0]
    assert (
        rows_by_id[1]["score"] == rows_by_id[2]["score"]
        and rows_by_id[1]["keep"]
        and rows_by_id[8]["keep"]
    )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert score_quality(docs, fit_quality_model(docs)).select("keep").collect() == []
