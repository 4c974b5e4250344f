"""Tests for DOM parsing, tree message passing and main-text extraction. All pages are synthetic."""

import re
from itertools import product

import numpy as np
import pytest

from casewatch.llm import dom
from casewatch.llm.html_extraction import extract_main_text, fit_content_model
from casewatch.llm.starter_pages import generate_seed_pages
from casewatch.llm.tree_model import Forest, TreeModel
from casewatch.sources.tables import create_local_table
from tests.llm.made_up import collect_by_id, prose
from tests.support.results import collect_rows

FIRST = prose(1, 50)
SECOND = prose(2, 30)
OTHER = prose(3, 70)
MENU_HTML = (
    '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
)
BODY_HTML = f"<p>{FIRST}</p><h2>More</h2><ul><li>Short item</li></ul><p>{SECOND}</p>"
ARTICLE_TEXT = "\n\n".join(["The headline", FIRST, "More", "Short item", SECOND])
# Hand-written so that they are independent of the seed page layouts used for training.
PAGE_LAYOUTS = [
    f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><div role="dialog"><p>{OTHER}</div><main>
    <article><header><h1>The headline</h1></header>{BODY_HTML}<aside><p>{OTHER}</aside>
    <footer>Posted in news</footer></article><section id="comments"><h2>3 comments</h2>
    {f"<article><b>Kim</b><p>{OTHER}<p>{OTHER}</article>" * 9}</section></main><footer>{OTHER}""",
    f"""<form id="all"><div id="topBar">{MENU_HTML}</div><div class="wrap with-sidebar">
    <div id="primary"><h1>The headline</h1><div class="adSlot"><p>{OTHER}</p></div>{BODY_HTML}</div>
    <div id="sideBar"><p>{OTHER}</p></div></div><div id="foot">{OTHER}</div></form>""",
    f"""<table><tr><td colspan=2>{MENU_HTML}<tr><td>{MENU_HTML}<br>{MENU_HTML}<td><h1>The headline</h1>{BODY_HTML}
    <tr><td>&copy; 2020 Somebody. All rights reserved.</table>""",
    f"""<div class="q1">{MENU_HTML}</div><div class="q2">We use cookies to improve this site.</div>
    <div class="q3"><div class="q4"><h1>The headline</h1><div class="q5">{BODY_HTML}</div></div>
    <div class="q6">{f'<div class="q7"><div>Kim, 2 days ago</div><p>{OTHER}</p></div>' * 4}</div>
    </div><div class="q8"><p>{SECOND} Imprint.</p></div>""",
    f"<div>{MENU_HTML}</div><h1>The headline</h1>{BODY_HTML}<div>{MENU_HTML}<p>&copy; Somebody</div>",
    f"""<main><h1>The headline</h1><section><p>{FIRST}</p></section><div class="ad">{OTHER}</div>
    <section><h2>More</h2><ul><li>Short item</ul><p>{SECOND}</section>
    <form><p>{OTHER}</p><button>Send</button></form></main>""",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(generate_seed_pages(spark))


def extract_page_texts(spark, model, pages):
    df = create_local_table(
        spark, list(enumerate(pages)), "page_id bigint, html string"
    )
    rows_by_id = collect_by_id(
        extract_main_text(df.selectExpr("*", "1 AS text"), model), "page_id"
    )
    return [rows_by_id[page_id]["text"] for page_id in range(len(pages))]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 4, -1, 6])
    kinds = rng.integers(0, 2, 8)
    features = rng.normal(size=(8, 3))
    model = TreeModel(rng.normal(size=(2, 3)), rng.normal(size=(2, 2, 2)))
    labellings = np.array(list(product((0, 1), repeat=8)))
    edge_scores = model.edges[kinds, labellings[:, parents], labellings] * (
        parents >= 0
    )
    weights = np.exp(
        labellings @ (features * model.weights[kinds]).sum(axis=1)
        + edge_scores.sum(axis=1)
    )
    content_probs, _ = model.marginals(Forest(parents, kinds, features))
    assert content_probs == pytest.approx(weights @ labellings / weights.sum())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n b&amp;&#xe9;&lt;p&gt;<b>c<br>d<p>e</b>f", ["a b&é<p>c d", "ef"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- c --><title>t</title>a',
            ["a"],
        ),
        ("<div>a<p>b</p>c<hr>d</div></div></span>e", ["a", "b", "c", "d", "e"]),
        ('<p hidden>a<p style="display: none">b<p>c<button>d</button>e', ["ce"]),
        ("a<br>b<br> <BR/>c", ["a b", "c"]),
        ("<![bad]>a<![ >b <", ["ab <"]),
    ],
)
def test_parse_returns_visible_text_blocks(html, blocks):
    assert [node.text for node in dom.parse(html)[0] if node.text] == blocks


def test_extracts_article_from_hand_written_layouts(spark, model):
    pages = [f"<title>The headline - Site</title>{layout}" for layout in PAGE_LAYOUTS]
    assert extract_page_texts(spark, model, pages) == [ARTICLE_TEXT] * len(pages)


def test_removes_boilerplate_but_keeps_similar_looking_content(spark, model):
    steps = "".join(
        f'<div class="step"><div>Step {n}</div><p>{prose(n, 18)}</div>' for n in "123"
    )
    content_blocks = [
        f'<p class="margin-bottom">{OTHER}</p>',
        f'<section id="binary-search"><h2>Binary search</h2><p>{OTHER}</section>',
        f'<section id="related-work"><h2>Related work</h2><p>{OTHER}</section>'
        f'<section id="discussion"><h2>Discussion</h2><p>{prose(4, 20)}</section>',
        steps,
        '<ul><li><a href="/a">Ada Lovelace</a><li><a href="/b">Charles Babbage</a></ul>',
        "<div>Bake each cookie for ten minutes.</div>",
    ]
    boilerplate = [
        f'<div class="ad-slot"><p>{prose(5, 12)}</div>',
        f'<div class="newsletter"><p>{prose(5, 20)}</div>',
        f'<div class="share-buttons">{MENU_HTML}</div>',
        f"<aside><h2>More</h2><p>{OTHER}</aside>",
        '<section id="comments"><h2>Comments</h2>'
        + f'<div class="comment"><div>Kim</div><p>{OTHER}</div>' * 2
        + "</section>",
    ]

    def make_article(inner_html):
        return f"<article><h1>The headline</h1><p>{FIRST}</p>{inner_html}<p>{SECOND}</p></article>"

    def extract_all_text(html):
        return "\n\n".join(node.text for node in dom.parse(html)[0] if node.text)

    pages = (
        f"<nav>{MENU_HTML}</nav>{make_article(x)}<footer>{OTHER}"
        for x in content_blocks + boilerplate
    )
    expected = [
        extract_all_text(make_article(block))
        for block in content_blocks + [""] * len(boilerplate)
    ]
    assert extract_page_texts(spark, model, list(pages)) == expected


def test_generalizes_to_held_out_layouts(spark, model):
    pages = generate_seed_pages(spark, 200, seed=1).withColumnRenamed("text", "wanted")
    pairs = [
        (set(row["text"].split()), set(row["wanted"].split()))
        for row in collect_rows(extract_main_text(pages, model))
    ]
    n_correct = sum(len(actual & expected) for actual, expected in pairs)
    assert n_correct > 0.97 * sum(len(actual | expected) for actual, expected in pairs)


def test_training_labels_determine_extracted_content(spark):
    page = f"<article><h1>Title</h1><p>{FIRST}</article><div class='comments'><p>{OTHER}</div>"
    training_df = create_local_table(
        spark, [(page, OTHER)] * 5, "html string, text string"
    )
    assert extract_page_texts(spark, fit_content_model(training_df), [page]) == [OTHER]


def test_edge_case_pages(spark, model):
    long_page = "<article><h1>Long</h1>" + f"<p>{SECOND}" * 5000
    nested_page = "<div>" * 3000 + f"<article><p>{FIRST}"
    pages = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav><footer>{OTHER}</footer>",
        "<\0<p",
        long_page,
        nested_page,
        nested_page,
    ]
    actual = extract_page_texts(spark, model, pages)
    assert actual[:3] == ["", "", ""]
    assert actual[4:] == ["\n\n".join(["Long", *[SECOND] * 5000]), FIRST, FIRST]


def test_empty_table(spark, model):
    assert extract_page_texts(spark, model, []) == []
