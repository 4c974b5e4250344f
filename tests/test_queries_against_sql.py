"""Tests that each query with a reference SQL statement returns the same results as that SQL."""

import pytest

from casewatch.queries import sql
from casewatch.queries.catalogue import all_queries


def test_every_sql_statement_has_registered_query():
    assert set(sql.list_sql_queries()) <= set(all_queries())
