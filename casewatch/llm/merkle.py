"""Merkle-tree fingerprints: equal roots mean equal texts, and differing subtrees locate edits.

A text is split into sections, paragraphs and sentences, each including its trailing separator, so
the leaves cover every byte. A paragraph is a line. A section ends at a blank line, before a Markdown
heading, or after a paragraph selected by its hash. These boundaries are content-defined, so an edit
does not affect sections elsewhere. Very long sentences also use content-defined chunking, so edits
can be located in text without punctuation or spaces. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from hashlib import blake2b
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm import corpus
from casewatch.llm.arrays import mix_hash_bits

# (digest, size in bytes, children)
Node = tuple[bytes, int, Sequence["Node"]]
Span = tuple[int, int]

_SENTENCE = b"sentence"
_PARAGRAPH = b"paragraph"
_SECTION = b"section"
_ROOT = b"root"
_DIGEST_BYTES = 16
_PARAGRAPHS_PER_SECTION = 8
_LONG_SENTENCE_BYTES = 512
_AVG_CHUNK_CHARS = 64
_CHUNK_WINDOW_DTYPE = np.dtype("<u8")
_SENTENCE_PATTERN = re.compile(rb"(?:[^.!?]++|[.!?]++(?!\s))*+[.!?]*+\s*+")

_SPANS_DDL = "array<struct<start: int, end: int>>"
_COMPARISON_DDL = (
    f"fingerprint string, likeness double, removed {_SPANS_DDL}, added {_SPANS_DDL}"
)
_TREE_DDL = "array<struct<digest: binary, size: int, n_children: int>>"


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (the root digest in hex) and ``tree`` (the nodes in pre-order).

    A stored tree is enough to find the edits in a later version, without keeping the text.
    """

    def fingerprint_batch(texts: list[bytes]) -> Iterator[tuple]:
        return (
            (tree[0].hex(), list(_serialize_tree(tree)))
            for tree in map(build_tree, texts)
        )

    ddl = f"fingerprint string, tree {_TREE_DDL}"
    return corpus.with_computed_columns(
        docs, fingerprint_batch, [corpus.text_bytes(text)], ddl
    )


def compare_with_stored(
    docs: DataFrame, tree: str = "tree", text: str = "text"
) -> DataFrame:
    """Add the text's ``fingerprint`` and the result of ``compare`` against a stored earlier tree.

    A null tree is treated as the tree of an empty text.
    """

    def compare_batch(
        stored_trees: list[list[dict] | None], texts: list[bytes]
    ) -> Iterator[tuple]:
        for nodes, new_tree in zip(stored_trees, map(build_tree, texts), strict=True):
            yield new_tree[0].hex(), *compare(
                _deserialize_tree(iter(nodes)) if nodes else build_tree(b""), new_tree
            )

    inputs = [F.col(tree), corpus.text_bytes(text)]
    return corpus.with_computed_columns(docs, compare_batch, inputs, _COMPARISON_DDL)


def compare_versions(
    docs: DataFrame, versions: Mapping[str, str], text: str = "text"
) -> DataFrame:
    """Add the text's ``fingerprint``, and compare the text with other columns in the same row.

    ``versions`` maps each output column to the text column to compare against. The output column
    holds that text's ``fingerprint`` and the result of ``compare``.
    """

    def compare_batch(*columns: list[bytes]) -> Iterator[tuple]:
        for texts in zip(*columns, strict=True):
            base_tree, *other_trees = map(build_tree, texts)
            yield base_tree[0].hex(), *(
                (other[0].hex(), *compare(base_tree, other)) for other in other_trees
            )

    inputs = [corpus.text_bytes(name) for name in (text, *versions.values())]
    fields = [
        "fingerprint string",
        *(f"`{name}` struct<{_COMPARISON_DDL}>" for name in versions),
    ]
    return corpus.with_computed_columns(docs, compare_batch, inputs, ", ".join(fields))


def build_tree(text: bytes) -> Node:
    sections, paragraphs = [], []
    lines = text.splitlines(keepends=True)
    for line, next_line in zip(lines, [*lines[1:], b"#"], strict=False):
        sentences = [
            (
                blake2b(chunk, digest_size=_DIGEST_BYTES, person=_SENTENCE).digest(),
                len(chunk),
                (),
            )
            for sentence in _SENTENCE_PATTERN.findall(line)
            if sentence
            for chunk in _chunk_sentence(sentence)
        ]
        paragraphs.append(paragraph := _build_parent(_PARAGRAPH, sentences))
        is_hash_boundary = paragraph[0][0] % _PARAGRAPHS_PER_SECTION == 0
        if is_hash_boundary or line.isspace() or next_line.startswith(b"#"):
            sections.append(_build_parent(_SECTION, paragraphs))
            paragraphs = []
    return _build_parent(_ROOT, sections)


def compare(old: Node, new: Node) -> tuple[float, list[Span], list[Span]]:
    """Return the similarity (``likeness``) and ``removed`` and ``added`` byte spans of two texts.

    Equal nodes are matched level by level, and only unmatched subtrees are expanded. Similarity is
    the fraction of both texts' bytes that matched, or 1 for two empty texts. Moved text also
    matches, so compare root digests to test for equality.
    """
    left, right = [(0, old)], [(0, new)]
    for _ in (_SECTION, _PARAGRAPH, _SENTENCE):
        left, right = _open(_find_unmatched_nodes(left, right)), _open(
            _find_unmatched_nodes(right, left)
        )
    removed = _spans(_find_unmatched_nodes(left, right))
    added = _spans(_find_unmatched_nodes(right, left))
    changed_bytes = sum(end - start for start, end in removed + added)
    return 1 - changed_bytes / max(old[1] + new[1], 1), removed, added


def _chunk_sentence(sentence: bytes) -> list[bytes]:
    """Split a long sentence at character boundaries selected by a hash of the preceding bytes."""
    if len(sentence) <= _LONG_SENTENCE_BYTES:
        return [sentence]
    window_size = _CHUNK_WINDOW_DTYPE.itemsize
    windows = np.ndarray(
        len(sentence) - window_size, _CHUNK_WINDOW_DTYPE, sentence, strides=(1,)
    )
    is_char_start = (np.frombuffer(sentence, np.uint8)[window_size:] & 0xC0) != 0x80
    is_hash_boundary = mix_hash_bits(windows) % _AVG_CHUNK_CHARS == 0
    boundaries = np.flatnonzero(is_hash_boundary & is_char_start) + window_size
    # Enforce a minimum gap, or a run of one repeated character could be split at every position.
    boundaries = boundaries[np.diff(boundaries, prepend=0) >= window_size]
    return [
        sentence[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), len(sentence)])
    ]


def _build_parent(level: bytes, children: list[Node]) -> Node:
    digests = b"".join([child[0] for child in children])
    digest = blake2b(digests, digest_size=_DIGEST_BYTES, person=level).digest()
    return digest, sum([child[1] for child in children]), children


def _find_unmatched_nodes(
    nodes: list[tuple[int, Node]], other_nodes: list[tuple[int, Node]]
) -> list:
    """Return the multiset difference of two lists of (offset, node) pairs, compared by digest."""
    digest_counts = Counter([node[0] for _, node in other_nodes])
    unmatched = []
    for entry in nodes:
        if digest_counts.get(digest := entry[1][0]):
            digest_counts[digest] -= 1
        else:
            unmatched.append(entry)
    return unmatched


def _open(nodes: list[tuple[int, Node]]) -> list[tuple[int, Node]]:
    expanded = []
    for start, (_, _, children) in nodes:
        child_offsets = accumulate([child[1] for child in children], initial=start)
        expanded += zip(child_offsets, children, strict=False)
    return expanded


def _spans(nodes: list[tuple[int, Node]]) -> list[Span]:
    boundaries = []
    for start, (_, size, _) in nodes:
        if boundaries and boundaries[-1] == start:
            boundaries[-1] += size
        else:
            boundaries += start, start + size
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def _serialize_tree(node: Node) -> Iterator[tuple[bytes, int, int]]:
    digest, size, children = node
    yield digest, size, len(children)
    for child in children:
        yield from _serialize_tree(child)


def _deserialize_tree(nodes: Iterator[dict]) -> Node:
    node = next(nodes)
    return (
        node["digest"],
        node["size"],
        [_deserialize_tree(nodes) for _ in range(node["n_children"])],
    )
