"""Tests for URL filter rules and the fallback character n-gram models. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from casewatch.llm import markov
from casewatch.llm.queries import URL_RULES, url_verdicts
from casewatch.llm.url_filter import apply_rules, fit_url_model, classify_urls
from casewatch.sources.tables import create_local_table
from tests.support.results import collect_rows

EXPECTED_URL_DECISIONS = {
    "https://WWW.Example.com/en/a#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, None),
    "http://a.com:80/": ("a.com:80", "/", None, None),
    "ftp://net/fr/http://b.com/": ("net", "/fr/http://b.com/", "net/fr/", "block"),
    "http://É.net/ES/": ("É.net", "/ES/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def reference_log_likelihood(training_texts, text, order):
    def extract_ngrams(line):
        padded = "\x02" * order + line + "\x03"
        positions = range(order, len(padded))
        return [
            (padded[i], [padded[i - size : i] for size in range(order + 1)])
            for i in positions
        ]

    next_char_counts = defaultdict(Counter)
    for character, contexts in (
        ngram for line in training_texts for ngram in extract_ngrams(line)
    ):
        for context in contexts:
            next_char_counts[context][character] += 1
    log_likelihood = 0
    for character, contexts in extract_ngrams(text):
        probability = 1 / 256
        for counts in (
            next_char_counts[context]
            for context in contexts
            if next_char_counts[context].total() >= 2
        ):
            weight = markov.SMOOTHING * len(counts)
            probability = (counts[character] + weight * probability) / (
                counts.total() + weight
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(text) + 1)


def test_log_likelihood_ratio_matches_reference_witten_bell_model(spark):
    accepted = ["news/a", "news/b", "new\U0001f600\n", ""]
    rejected = ["bets/win", "bets/news"]
    rows = [(text, text in accepted) for text in accepted + rejected]
    models = markov.count_ngrams(
        create_local_table(spark, rows, "text string, accepted boolean"), 3, 2
    )
    texts = ["news/c", "bets", "", "\U0001f600\nz"]
    actual = markov.compute_log_likelihood_ratios(
        create_local_table(spark, list(zip(texts)), "text string"), models
    ).collect()
    expected = {
        text: reference_log_likelihood(accepted, text, 3)
        - reference_log_likelihood(rejected, text, 3)
        for text in texts
    }
    assert dict(actual) == pytest.approx(expected, abs=1e-4)


def test_classifies_unseen_hosts_with_calibrated_probabilities(spark, capsys):
    rng = random.Random(0)
    words = {
        "allow": "daily library school museum news",
        "block": "casino pills bets jackpot loan",
    }

    def make_example(true_label):
        host = "-".join(rng.sample(words[true_label].split(), 2)) + str(
            rng.randrange(999)
        )
        noisy_label = rng.choice(list(words)) if rng.random() < 0.2 else true_label
        return (
            f"https://{host}.example.org/{rng.randrange(999)}",
            noisy_label,
            true_label,
        )

    ddl = "url string, verdict string, truth string"
    train_df, holdout_df = (
        create_local_table(spark, [*map(make_example, [*words] * n)], ddl)
        for n in (1000, 100)
    )
    classified_df = classify_urls(holdout_df, [], fit_url_model(train_df))
    rows = collect_rows(classified_df)
    assert sum(row["verdict"] == row["truth"] for row in rows) >= 196
    allow_probabilities = [row["acceptance"] for row in rows if row["truth"] == "allow"]
    assert sum(allow_probabilities) / len(allow_probabilities) == pytest.approx(
        0.9, abs=0.06
    )
    classified_df.explain()
    assert not re.search("Python|Arrow|RDD", capsys.readouterr().out)


def test_applies_rules_with_model_fallback_to_edge_case_urls(spark):
    urls = [
        *EXPECTED_URL_DECISIONS,
        *EXPECTED_URL_DECISIONS,
        "http://long.org/" + "ab/" * 20_000,
    ]
    pages = create_local_table(spark, list(zip(urls)), "url string").selectExpr(
        "url",
        *(
            f"'mine' AS {name}"
            for name in ("text", "host", "verdict", "log_ratio", "gram")
        ),
    )
    rule_results_df = apply_rules(pages, URL_RULES)
    decisions_by_url = {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in rule_results_df.collect()
    }
    assert EXPECTED_URL_DECISIONS.items() <= decisions_by_url.items()
    rows = collect_rows(classify_urls(pages, URL_RULES, fit_url_model(rule_results_df)))
    assert len(rows) == len(urls) and {row["text"] for row in rows} == {"mine"}
    for row in rows:
        model_verdict = "allow" if row["acceptance"] >= 0.5 else "block"
        assert row["verdict"] == (decisions_by_url[row["url"]][3] or model_verdict)


def test_model_allows_all_urls_without_training_examples(spark):
    pages = create_local_table(spark, [("http://a.org/",), (None,)], "url string")
    model = fit_url_model(apply_rules(pages.limit(0), URL_RULES))
    assert [
        row.verdict for row in classify_urls(pages, URL_RULES, model).collect()
    ] == ["allow"] * 2
    assert classify_urls(pages.limit(0), URL_RULES, model).collect() == []


def test_query_returns_expected_verdict_for_each_page(spark, tmp_path):
    pages = create_local_table(
        spark, list(enumerate(EXPECTED_URL_DECISIONS)), "page_id bigint, url string"
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    result_df = url_verdicts(spark, str(tmp_path)).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    for row, (*expected_fields, verdict) in zip(
        sorted(result_df.collect()), EXPECTED_URL_DECISIONS.values(), strict=True
    ):
        assert list(row[1:4]) == expected_fields
        assert row.verdict in ([verdict] if verdict else ["allow", "block"])
