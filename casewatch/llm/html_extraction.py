"""Extract the main text of web pages using a graphical model over their DOM trees.

A text block is content if it belongs to the article, and an element is content if it contains such
a block. Evidence propagates both ways: from paragraphs up to their container, and from a container
down to its short lines. Pages are classified independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm import corpus, dom
from casewatch.llm.arrays import chunk_slices
from casewatch.llm.page_cues import N_FEATURES, extract_node_features
from casewatch.llm.tree_model import Forest, TreeModel, fit_tree_model

BLOCK_SEPARATOR = "\n\n"


def fit_content_model(labelled: DataFrame, *, max_pages: int = 1000) -> TreeModel:
    """Train on at most ``max_pages`` rows of ``html`` and ``text``, the expected main text.

    ``generate_seed_pages`` produces such rows, for use alone or with labelled pages from the crawl.
    """
    pairs = labelled.select(
        corpus.text_bytes("html").alias("html"), corpus.text_bytes()
    )
    sample = pairs.orderBy(F.xxhash64("html")).limit(max_pages).collect()
    trees, forest = _parse_pages([html for html, _ in sample])
    labels = []
    for nodes, (_, text) in zip(trees, sample, strict=True):
        blocks = set(text.decode(errors="replace").split(BLOCK_SEPARATOR))
        is_content = [
            node.tag == dom.TEXT_TAG and node.text in blocks for node in nodes
        ]
        for node_idx in range(len(nodes) - 1, 0, -1):
            is_content[nodes[node_idx].parent] |= is_content[node_idx]
        labels += is_content
    return fit_tree_model(forest, np.array(labels, bool), n_kinds=2)


def extract_main_text(
    pages: DataFrame, model: TreeModel, *, threshold: float = 0.5
) -> DataFrame:
    """Add ``text``, the blocks of ``html`` with a marginal probability of at least ``threshold``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Pages that are null, empty or without content produce an
    empty string. Malformed HTML is parsed on a best-effort basis, and duplicate rows get the same
    text.
    """

    def extract(pages: list[bytes]) -> Iterator[tuple[str]]:
        for chunk in chunk_slices(pages):
            trees, forest = _parse_pages(pages[chunk])
            is_content = iter((model.marginals(forest)[0] >= threshold).tolist())
            for nodes in trees:
                blocks = [node.text for node in nodes if next(is_content) and node.text]
                yield (BLOCK_SEPARATOR.join(blocks),)

    return corpus.with_computed_columns(
        pages, extract, [corpus.text_bytes("html")], "text string"
    )


def _parse_pages(pages: Sequence[bytes]) -> tuple[list[list[dom.Node]], Forest]:
    trees = []
    parents = []
    kinds = []
    feature_bits = []
    for page in pages:
        nodes, title = dom.parse(page.decode(errors="replace"))
        root_idx = len(parents)
        trees.append(nodes)
        parents += [-1, *(root_idx + node.parent for node in nodes[1:])]
        kinds += [node.tag == dom.TEXT_TAG for node in nodes]
        feature_bits += extract_node_features(nodes, title)
    features = (
        np.array(feature_bits, np.int64)[:, None] >> np.arange(N_FEATURES) & 1
    ).astype(float)
    return trees, Forest(
        np.array(parents, np.int64), np.array(kinds, np.int64), features
    )
