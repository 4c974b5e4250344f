"""Tests for table versioning, payload storage, feeds and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from casewatch.schemas import CASES, Table
from casewatch.sources.feeds import Feed
from casewatch.sources.payloads import build_origin
from casewatch.sources.scratch import materialize, scratch_scope, get_shared_dir
from casewatch.sources.store import TableStore
from casewatch.sources.tables import SchemaMismatchError, create_local_table
from tests.support import builders as b
from tests.support.crashes import (
    AFTER_COMMIT,
    BEFORE_COMMIT,
    crash,
    parametrize_crash_points,
)

COUNTS = Table("counts", {"name": "string", "n": "int"}, key=("name",))


def counts(spark, **values):
    return create_local_table(spark, list(values.items()), COUNTS.ddl)


def test_every_version_stays_readable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "it's a store"))
    versions = [{}, {"a": 1, "b": 1}, {"b": 1, "c": 2}, {}, {"b": 5}]
    for values in versions[1:]:
        with store.transaction() as txn:
            txn.write(COUNTS, counts(spark, **values))
    assert store.latest_version() == 4
    assert [
        dict(store.read(COUNTS, version).collect()) for version in range(5)
    ] == versions


def test_read_resolves_payload_from_committed_origin(spark, site):
    def replace_payload():
        with site.store.transaction() as txn:
            schedule_df = txn.read(CASES.schedule)
            origin = build_origin(txn.manifest.version, "'change'", "NULL", "7", "0")
            updated_df = schedule_df.filter("case_id = 'a'").withColumn(
                "origin", origin
            )
            txn.add_payloads(CASES, updated_df.selectExpr("origin", "'3' AS payload"))
            txn.write(
                CASES.schedule, updated_df.union(schedule_df.filter("case_id = 'b'"))
            )

    def read_payloads(version=None):
        return sorted(
            map(tuple, site.store.read(CASES, version)["case_id", "payload"].collect())
        )

    b.seed_table(
        site, CASES, [b.stored_case("a", payload="1"), b.stored_case("b", payload="2")]
    )
    with crash(site, BEFORE_COMMIT):
        replace_payload()
    assert read_payloads() == [("a", "1"), ("b", "2")]
    replace_payload()
    assert read_payloads() == [("a", "3"), ("b", "2")] and read_payloads(1) == [
        ("a", "1"),
        ("b", "2"),
    ]


@parametrize_crash_points
def test_table_position_and_feed_commit_atomically(spark, site, moment):
    feed = Feed(site.outbox, COUNTS)
    with crash(site, moment), site.store.transaction() as txn:
        txn.publish(feed, txn.write(COUNTS, counts(spark, a=1)))
        txn.position["read"] = 1
    assert feed.read(spark).isEmpty()

    site.store.recover()
    actual = (
        site.store.read(COUNTS).count(),
        feed.read(spark).count(),
        site.store.position("read"),
    )
    assert actual == ((1, 1, 1) if moment == AFTER_COMMIT else (0, 0, None))


def test_failed_feed_write_aborts_commit(spark, site):
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('no luck')) AS name", "1 AS n"
    )
    with pytest.raises(Exception, match="no luck"), site.store.transaction() as txn:
        txn.publish(Feed(site.outbox, COUNTS), failing_df)
    assert site.store.latest_version() == 0


def test_concurrent_write_conflict_rejects_later_commit(spark, site):
    with pytest.raises(FileExistsError), site.store.transaction() as slower_txn:
        slower_txn.position["writer"] = "slower"
        with TableStore(spark, site.store.root).transaction() as faster_txn:
            faster_txn.position["writer"] = "faster"
    assert site.store.position("writer") == "faster"


def test_adopt_rejects_schema_mismatch(spark, site, tmp_path):
    spark.range(1).selectExpr("id AS n").write.parquet(str(tmp_path / "other"))
    with pytest.raises(
        SchemaMismatchError,
        match="name is absent, expected string; n is bigint, expected int",
    ):
        site.store.adopt({COUNTS: str(tmp_path / "other")})


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialize(spark.range(1)))
    assert all(
        path.is_relative_to(get_shared_dir(spark))
        for path in unscoped_paths + scoped_paths
    )
    assert all(path.exists() for path in unscoped_paths)
    assert not any(path.exists() for path in scoped_paths)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
