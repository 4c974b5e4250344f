"""Tests for column-wise suffix array construction and the substring deduplication built on it."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from casewatch.llm import bwt, queries
from casewatch.llm.suffix_dedup import (
    to_arrow_uri,
    group_into_shards,
    remove_duplicate_substrings,
)
from casewatch.sources.tables import create_local_table
from tests.llm import plain
from tests.llm.made_up import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support.results import collect_rows


def get_kept_and_removed(row):
    return row["kept"], [(span["start"], span["end"]) for span in row["removed"]]


@pytest.mark.parametrize("block_entries", [3, 1000])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, monkeypatch, block_entries):
    monkeypatch.setattr(bwt, "_BLOCK_ENTRIES", block_entries)
    rng = random.Random(block_entries)
    for _ in range(25):
        lengths = np.array(rng.choices(range(1, 12), k=rng.randint(1, 7)))
        concatenated = bytes(rng.choices(b"\0ab\xff", k=lengths.sum()))
        ends = np.repeat(np.cumsum(lengths), lengths)
        sorted_suffixes = sorted(
            (concatenated[start:end], start) for start, end in enumerate(ends)
        )
        suffixes, starts = zip(*sorted_suffixes, strict=True)
        suffix_array = bwt.build_suffix_array(
            np.frombuffer(concatenated, np.uint8), lengths, tmp_path.as_uri()
        )
        assert tuple(suffix_array.starts) == starts
        pairs = zip([b"", *suffixes], suffixes, strict=False)
        assert suffix_array.shared.tolist() == [
            len(commonprefix(pair)) for pair in pairs
        ]
    assert not any(tmp_path.iterdir())


def test_reads_spill_file_once_per_column(tmp_path, monkeypatch):
    reads, original_blocks = [], bwt._SpillFile.blocks
    monkeypatch.setattr(
        bwt._SpillFile, "blocks", lambda file: reads.append(1) or original_blocks(file)
    )
    bwt.build_suffix_array(
        np.frombuffer(b"bananaband", np.uint8), np.array([6, 4]), tmp_path.as_uri()
    )
    assert len(reads) == 6


def test_groups_whole_batches_into_shards_up_to_size_limit():
    sizes = [[4, 2], [], [4], [1], [30], [5], [5]]
    texts = (pa.array([b"x" * size for size in batch], pa.binary()) for batch in sizes)
    shards = group_into_shards(
        (pa.record_batch({"text": column}) for column in texts), 10
    )
    lengths_per_shard = [[*map(len, shard["text"].to_pylist())] for shard in shards]
    assert lengths_per_shard == [[4, 2, 4], [1], [30], [5, 5]]


def test_finds_duplicates_across_batch_and_shard_boundaries(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    shared_text = prose("shared", 300)
    texts = {
        n: f"{prose(n, 30)} {shared_text[37 * n : 45 * n + 60]} {prose(-n, 30)}"
        for n in range(25)
    }
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(make_documents(spark, texts), shard_bytes=2000)
    )
    assert {
        doc_id: get_kept_and_removed(row) for doc_id, row in rows_by_id.items()
    } == plain.reference_substring_dedup(texts, 100)
    assert any(row["removed"] for row in rows_by_id.values())


def test_matches_brute_force_on_boundaries_overlaps_and_long_texts(spark):
    passage = "".join(map(str, range(100, 160)))
    long_text = prose("long", 30_000)
    texts = {
        5: f"<{passage}>",
        6: f"[{passage[:99]}]",
        7: f"({passage[:100]})({passage[3:120]})",
        2: passage[100:],
        3: "x" * 100,
        4: "y" * 101,
        8: "æøå" * 90,
        9: passage[:60],
        10: passage[60:130],
        11: long_text,
        12: f"{prose(12)} {long_text[100_000:150_000]}",
    }
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(make_documents(spark, texts))
    )
    assert {
        doc_id: get_kept_and_removed(row) for doc_id, row in rows_by_id.items()
    } == plain.reference_substring_dedup(texts, 100)
    assert (
        get_kept_and_removed(rows_by_id[4]) == (b"y", [(1, 101)])
        and not rows_by_id[6]["removed"]
    )


def test_splitting_skewed_anchors_misses_no_duplicates(spark):
    rng = random.Random(3)
    texts = {n: "".join(rng.choices("ab", k=rng.randint(0, 90))) for n in range(50)}
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(
            make_documents(spark, texts), min_bytes=12, fragments_per_anchor=3
        )
    )
    assert {
        doc_id: get_kept_and_removed(row) for doc_id, row in rows_by_id.items()
    } == plain.reference_substring_dedup(texts, 12)


def test_removes_shared_phrases_only_at_or_above_min_length(spark):
    texts = {}
    for length in range(30, 140):
        phrase = prose(length, 60)[:length]
        texts[length] = f"{prose(-length, 30)}<{phrase}>{prose(f'after {length}', 30)}"
        texts[1000 + length] = (
            f"{prose(1000 + length, 30)}[{phrase}]{prose(2000 + length, 30)}"
        )
    for corpus in (
        texts,
        {doc_id: text for doc_id, text in texts.items() if doc_id % 1000 < 80},
    ):
        rows_by_id = collect_by_id(
            remove_duplicate_substrings(make_documents(spark, corpus))
        )
        expected = plain.reference_substring_dedup(corpus, 100)
        assert {
            doc_id: get_kept_and_removed(row) for doc_id, row in rows_by_id.items()
        } == expected


def test_handles_edge_case_documents(spark):
    rows = collect_rows(remove_duplicate_substrings(make_edge_case_documents(spark)))
    assert len(rows) == 12 and {row["start"] for row in rows} == {"mine"}
    for row in rows:
        text_bytes = (row["text"] or "").encode()
        assert get_kept_and_removed(row) == (
            (b"", [(0, len(text_bytes))]) if row["doc_id"] == 2 else (text_bytes, [])
        )


def test_identical_long_rows_are_not_deduplicated_against_each_other(spark):
    long_row = (1, prose("long", 30_000))
    docs = create_local_table(
        spark, [long_row, long_row], "doc_id bigint, text string"
    ).coalesce(1)
    assert [
        row.removed
        for row in remove_duplicate_substrings(docs).select("removed").collect()
    ] == [[], []]


def test_handles_empty_input(spark):
    assert (
        remove_duplicate_substrings(make_documents(spark, []))
        .select("kept", "removed")
        .collect()
        == []
    )


@pytest.fixture
def mounted_folder(spark, settings, tmp_path):
    """Point the checkpoint directory at a ViewFS mount that only Hadoop can resolve."""
    mount_link_key = "fs.viewfs.mounttable.cluster.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_link_key, tmp_path.as_uri())
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    spark.conf.set("spark.checkpoint.dir", "viewfs://cluster/shared")
    yield
    spark.conf.set("spark.checkpoint.dir", original_checkpoint_dir)


def test_query_matches_brute_force_on_viewfs_mount(spark, mounted_folder, tmp_path):
    texts = {
        n: f"{prose(n, 30 + n)} {prose('shared', 60)[n:]} {prose(-n, 9)}"
        for n in range(1, 9)
    }
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert sorted(result_df.collect()) == [
        (
            n,
            size := len(texts[n].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for n, (kept_bytes, spans) in plain.reference_substring_dedup(
            texts, 100
        ).items()
    ]


def test_converts_s3a_path_to_arrow_uri():
    assert to_arrow_uri("s3a://bucket/a folder/x") == "s3://bucket/a%20folder/x"
