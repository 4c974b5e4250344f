"""Helpers for running queries and comparing their results."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb


def collect_rows(df):
    """Collect rows as dicts via Arrow, which unlike pandas can represent the year 9999."""
    return df.toArrow().to_pylist()


def read_published_messages(site, event_name):
    """Return the outbox messages for an event, asserting that each is keyed by its person ID."""
    records = site.messages(event_name).read(site.store.spark).collect()
    assert all(key == json.loads(value)["person_id"] for key, value in records)
    return [json.loads(value) for _, value in records]


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table().to_pylist()


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    non_float_values = (
        value for _, value in sorted(row.items()) if not isinstance(value, float)
    )
    return [repr(_to_utc(value)) for value in non_float_values]


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and _to_utc(actual) == _to_utc(expected)
