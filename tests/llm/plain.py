"""Brute-force reference implementations of the exact operators, over an ID-to-text mapping."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, groupby

import xxhash

WHITE_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def split_words(text):
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def reference_line_dedup(texts, min_documents):
    def normalize(line):
        return lower_ascii(line.strip(WHITE_SPACE))

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_freq = Counter(
        key
        for lines in lines_by_doc.values()
        for key in set(map(normalize, lines))
        if key
    )
    return {
        doc_id: [line for line in lines if doc_freq[normalize(line)] < min_documents]
        for doc_id, lines in lines_by_doc.items()
    }


def simhash(text):
    words = split_words(lower_ascii(text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_components(fingerprints, radius):
    """Map each key to the smallest key in its connected component."""
    component = {key: key for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius:
            low, high = sorted([component[a], component[b]])
            if low != high:
                component = {
                    key: low if label == high else label
                    for key, label in component.items()
                }
    return component


def reference_substring_dedup(texts, min_bytes):
    """Return the retained bytes and removed spans for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = retained, [(run[0], run[-1] + 1) for run in runs]
    return results
