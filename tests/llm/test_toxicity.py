"""Tests for the subword toxicity classifier."""

import random
import re
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from casewatch.llm import toxicity
from casewatch.llm.arrays import tokenize_lowercase
from casewatch.llm.toxicity import fit_toxicity_model, score_toxicity
from casewatch.sources.tables import create_local_table
from tests.llm.made_up import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support.results import collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic test data: mild insults mapped to their misspellings.
INSULTS = {
    "blockhead": "bl0ckhead",
    "nincompoop": "nincompooop",
    "scoundrel": "SCOUNDRELZ",
}


def make_toxic_text(seed, word):
    return f"{prose(seed, 40)} {word} {prose(-seed, 40)} {word}!"


def get_subword_buckets(word):
    return toxicity._hash_subwords(tokenize_lowercase([word.encode()]))[1]


def reference_score(model, text):
    """Compute the toxicity score by averaging subword embeddings word by word and applying softmax."""
    words = re.findall(r"[^\W_]+", text or "")
    embeddings = dict(zip(model.buckets, model.embeddings))
    embedding_sum = sum(
        (embeddings.get(b, 0) for word in words for b in get_subword_buckets(word)),
        np.zeros(16),
    )
    exp_logits = np.exp(embedding_sum / (len(words) + 20) @ model.output + model.bias)
    return exp_logits[1] / exp_logits.sum()


def test_gradients_of_both_layers_match_finite_differences():
    words, word_weights, _ = zip(
        *toxicity._extract_features([prose(n, 9).encode() for n in range(4)])
    )
    table = pa.table(
        {
            "words": words,
            "shares": word_weights,
            "toxic": [0, 1, 1, 0],
            "weight": [0.3] * 4,
        }
    )
    batch = toxicity.MiniBatch(table, np.arange(2**20))
    rng = np.random.default_rng(0)
    params = [rng.normal(size=shape) for shape in ((len(batch.rows), 5), (5, 2), (2,))]
    params.append(rng.random(len(batch.rows)) < 0.5)
    loss, gradients = batch.gradients(*params)
    for i, gradient in enumerate(gradients):
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_loss, _ = batch.gradients(
            *params[:i], params[i] + delta, *params[i + 1 :]
        )
        assert perturbed_loss - loss == pytest.approx(
            np.vdot(gradient, delta), rel=1e-3
        )


def test_detects_unseen_misspellings(spark):
    texts = [
        prose(n) if n % 5 else make_toxic_text(n, list(INSULTS)[n % 3])
        for n in range(300)
    ]
    labels = create_local_table(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(make_documents(spark, texts), labels, max_examples=400)
    holdout_texts = [
        *(make_toxic_text(999, word) for word in INSULTS.values()),
        prose(999),
        "",
        None,
    ]
    rows_by_id = collect_by_id(
        score_toxicity(make_documents(spark, holdout_texts), model)
    )
    assert [rows_by_id[doc_id]["predicted"] for doc_id in range(6)] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]
    expected_scores = [reference_score(model, text) for text in holdout_texts]
    assert [rows_by_id[doc_id]["score"] for doc_id in range(6)] == pytest.approx(
        expected_scores, abs=1e-4
    )
    assert np.linalg.matrix_rank(model.embeddings.astype(float)) == 16


def train_and_predict(spark, toxic_texts, benign_texts, holdout_texts):
    texts = [*toxic_texts, *benign_texts]
    labels = create_local_table(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(make_documents(spark, texts), labels)
    rows_by_id = collect_by_id(
        score_toxicity(make_documents(spark, holdout_texts), model)
    )
    return [rows_by_id[doc_id]["predicted"] for doc_id in range(len(holdout_texts))]


def test_near_duplicate_training_examples_do_not_reduce_recall(spark):
    # A third of the training rows are near-duplicates of one long synthetic toxic text.
    base_words = f"{prose('rant', 1500)} dunderhead".split()
    near_duplicates = [
        " ".join([*base_words[: 7 * n], f"edit{n}", *base_words[7 * n + 5 :]])
        for n in range(150)
    ]
    toxic_texts = [make_toxic_text(n, list(INSULTS)[n % 3]) for n in range(1, 91)]
    benign_texts = [prose(f"harmless{n}") for n in range(300)]
    predictions = train_and_predict(
        spark,
        near_duplicates + toxic_texts[:60],
        benign_texts[:240],
        toxic_texts[60:] + benign_texts[240:],
    )
    assert (sum(predictions[:30]), sum(predictions[30:])) == (30, 0)


def test_learns_large_toxic_vocabulary(spark):
    # Random letter sequences serve as synthetic insults.
    words = [
        "".join(random.Random(n).choices(ascii_lowercase, k=10)) for n in range(300)
    ]
    training_words = words * 3 + words[:150] * 2
    toxic_texts = [
        make_toxic_text(n, word) for n, word in enumerate(training_words, start=1)
    ]
    benign_texts = [prose(f"harmless{n}", 82) for n in range(1300)]
    holdout_texts = [
        make_toxic_text(n, word) for n, word in enumerate(words, start=5000)
    ]
    predictions = train_and_predict(
        spark, toxic_texts, benign_texts[:1200], holdout_texts + benign_texts[1200:]
    )
    assert sum(predictions[:300]) >= 0.95 * 300 and sum(predictions[300:]) <= 2


def test_handles_edge_case_documents_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, None),
        (None, 1),
        (7, 5),
        (8, 0),
        (99, 1),
    ]
    model = fit_toxicity_model(docs, create_local_table(spark, labels, LABELS_SCHEMA))
    rows = collect_rows(score_toxicity(docs, model))
    assert len(rows) == 12 and all(0 <= row["score"] <= 1 for row in rows)
    assert {row["doc_id"] for row in rows if row["predicted"]} == {1, 2}


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["a", "b"], []), (["a", ""], [(0, 1)])]
)
def test_flags_nothing_when_training_data_lacks_a_class(spark, texts, labels):
    docs = make_documents(spark, texts)
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, create_local_table(spark, labels, LABELS_SCHEMA))
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * len(texts)
