"""Tests for physical plan properties that matter only at scale and do not show up in results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from casewatch.functions.wire import SNAPSHOT
from casewatch.operators import deadlines, messages
from casewatch.operators.skew import BROADCAST_SETTING, join_updates
from casewatch.plans.cases import catch_up
from casewatch.plans.landing import land_message_log
from casewatch.plans.payments import merge_payment_changes
from casewatch.sources.events import read_events
from casewatch.sources.scratch import materialize
from casewatch.sources.tables import create_local_table
from tests.support.results import assert_same_rows, collect_rows


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch):
    """Record the path and physical plan of every subsequent Parquet write."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        writes.append(
            (path, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return writes


@pytest.fixture
def no_broadcasts(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings(BROADCAST_SETTING, "0")


def count_unconditional_parses(df):
    """Count ``from_json`` calls evaluated for every row, excluding fallbacks and later branches."""

    def count_parses(node, child_limits):
        children = node.children()
        class_name = node.getClass().getSimpleName()
        n_children = child_limits.get(class_name, children.size())
        child_parses = sum(
            count_parses(children.apply(n), child_limits) for n in range(n_children)
        )
        return child_parses + (class_name == "JsonToStructs")

    total, plan_node = 0, df._jdf.queryExecution().optimizedPlan()
    while plan_node.children().size():
        expressions = (
            plan_node.expressions().apply(n)
            for n in range(plan_node.expressions().size())
        )
        json_expressions = (
            expression
            for expression in expressions
            if "from_json" in expression.toString()
        )
        total += sum(
            count_parses(expression, {"Coalesce": 1, "CaseWhen": 2})
            for expression in json_expressions
        )
        plan_node = plan_node.children().apply(0)
    return total


def get_ancestor_operators(plan_text, leaf, stop):
    """Yield the ancestors of each plan line containing ``leaf``, stopping before ``stop``."""
    lines = [
        re.match(r"([ :+-]*)(.*)", line).groups() for line in plan_text.splitlines()
    ]
    for leaf_index in (n for n, (_, operator) in enumerate(lines) if leaf in operator):
        depth = len(lines[leaf_index][0])
        for indent, operator in reversed(lines[:leaf_index]):
            if len(indent) < depth:
                if stop in operator:
                    break
                depth = len(indent)
                yield operator


def test_small_update_does_not_shuffle_large_table(spark, plan, settings):
    settings(BROADCAST_SETTING, "10000")
    target_df = materialize(
        spark.range(20_000).selectExpr("id", "sha1(string(id)) AS payload")
    )
    updates_df = create_local_table(
        spark, [(5, "replaces"), (-1, "adds")], "id bigint, note string"
    )
    joined_df = join_updates(target_df, updates_df, "id")
    assert "FullOuter" not in plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(target_df.join(updates_df, "id", "full"))
    )
