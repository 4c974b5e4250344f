"""Backup, restore, and migration of exports that use the legacy database schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from casewatch.functions.problems import has_problems
from casewatch.operators.legacy import LegacyLayout, admit_legacy_rows
from casewatch.schemas import CASES, PAYMENTS, PERSONS, Table
from casewatch.sources.locations import Locations
from casewatch.sources.store import TableStore
from casewatch.sources.tables import read_table, validate_schema

STATE_TABLES = (CASES, PERSONS, PAYMENTS)


def save_tables(backup: TableStore, tables: Mapping[Table, DataFrame]) -> int:
    """Save the tables as one version and return its number. A failed save creates no version."""
    with backup.transaction() as txn:
        for table, df in tables.items():
            txn.write(table, df)
    return txn.manifest.version


def restore_tables(
    backup: TableStore, version: int | None = None
) -> dict[Table, DataFrame]:
    """Load the three state tables from one version, raising on any schema mismatch."""
    manifest = backup.manifest(version)
    for table in STATE_TABLES:
        if table.name not in manifest.tables:
            raise LookupError(
                f"{backup.root} holds no {table.name} in version {manifest.version}"
            )
        table_path = backup.path_of(manifest.tables[table.name])
        validate_schema(backup.spark.read.parquet(table_path), table)
    return {table: backup.read(table, manifest.version) for table in STATE_TABLES}


def migrate_legacy_export(
    site: Locations, export_path: str, layout: LegacyLayout
) -> DataFrame:
    """Initialize a table from a legacy export, quarantining rows that violate a constraint.

    The migration is idempotent, and never overwrites a table created from another source.
    """
    store, table = site.store, layout.present
    origin_key = f"origin of {table.name}"
    source_path = store.files.absolute(export_path)
    manifest = store.recover()
    if manifest.position.get(origin_key) != source_path:
        if manifest.holds(table):
            raise FileExistsError(f"{store.root} already holds {table.name}")
        validated = admit_legacy_rows(
            read_table(store.spark, layout.old, export_path), layout
        )
        with store.transaction() as txn:
            txn.publish(site.rejected(table), validated.filter(has_problems()))
            txn.write(table, validated.filter(~has_problems()).drop("problems"))
            txn.position[origin_key] = source_path
    return store.read(table)
