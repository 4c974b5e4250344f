"""Shared pytest fixtures for the Spark session and table storage locations."""

from __future__ import annotations

import os

import pytest

from casewatch.operators.deadlines import case_rules
from casewatch.session import build_session
from casewatch.sources.locations import Locations
from casewatch.sources.policies import standard_policies


def pytest_collection_modifyitems(items):
    """Run tests that wait for a background query last."""
    items.sort(key=_needs_result)


def _needs_result(item):
    return "result" in item.fixturenames


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build the shared session. Its time zone is neither UTC nor Oslo, to expose any dependence on it."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "Europe/London",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def rules(spark):
    return case_rules(standard_policies(spark))


@pytest.fixture
def site(spark, tmp_path):
    return Locations.under(spark, str(tmp_path / "site"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
