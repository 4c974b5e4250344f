"""Small synthetic test corpora, with text generated from random syllables."""

from __future__ import annotations

import random
from itertools import accumulate, product

from casewatch.sources.tables import create_local_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ka lo mi ne pu ra si to vu ze ba de fi go hu jå ün".split()
_WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 10) for rank in range(len(_WORDS))))
# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMN_NAMES = (
    "id variant key lines hash count first fingerprint score keep size weight stratum copy copies"
    " start end removed kept anchor overlap contaminated toxic predicted draw n_rows n_lines"
).split()


def prose(seed, n_words=120):
    rng = random.Random(seed)
    words = rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def make_documents(spark, texts, source=lambda doc_id: "web"):
    """Create a documents DataFrame from an ID-to-text mapping or a list of texts."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (doc_id, text, "xx", source(doc_id), len(text or "")) for doc_id, text in pairs
    ]
    return create_local_table(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents(spark):
    """Create documents that cover common edge cases.

    Includes nulls in every document column, empty and long texts, duplicate rows and IDs, and
    conflicting column names.
    """
    rows = [
        (1, prose(1), "xx", "web", 0),
        (1, prose(1), "xx", "web", 0),
        (2, prose(1), None, None, None),
        (3, prose(3), "xx", "", 0),
        (3, prose(4), "xx", "web", 0),
        (4, None, "xx", "web", 0),
        (5, "", "xx", "web", 0),
        (6, " \n\t\n", "xx", "blank", 0),
        (7, "\0 \U0001f600 İß́\r\n", "xx", "web", 0),
        (8, prose(8, 60_000), "xx", "books", 0),
        (None, prose(9), "xx", "web", 0),
        (None, None, None, None, None),
    ]
    extra_columns = (
        f"'mine' AS `{name}`" for name in [*_CONFLICTING_COLUMN_NAMES, "a.b"]
    )
    return create_local_table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *extra_columns
    )


def collect_by_id(df, id_column="doc_id"):
    return {row[id_column]: row for row in df.toArrow().to_pylist()}
