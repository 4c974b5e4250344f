"""Small test tables with many edge cases. All values, valid or malformed, are synthetic.

Timestamps come from a coarse grid with tiny offsets, so ties and exact boundary values are common.
The log is skewed, with a third of its rows in one case, and arrival times are often out of log order.
"""

from __future__ import annotations

import json
from datetime import UTC
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from casewatch import schemas

STATE_POLICIES = {
    "START": ("never", 0, 0),
    "FRILANS_START": ("never", 0, 0),
    "AVSLUTTET": ("never", 0, 0),
    "TIL_INFOTRYGD": ("fixed", 0, 0),
    "AVVENTER_HISTORIKK": ("fixed", 0, 0),
    "TIL_UTBETALING": ("business", 0, 0),
    "AVVENTER_INNTEKTSMELDING": ("spread", 35, 37),
    "AVVENTER_SØKNAD": ("spread", 1, 2),
    "AVSLUTTET_UTEN_UTBETALING": ("weekly", 0, 0),
}
PAYMENT_POLICIES = {
    "CREATED": ("spread", 48, 71),
    "APPROVED": ("fixed", 0, 0),
    "PENDING": ("business", 0, 0),
    "FAILED": ("night", 0, 0),
    "ON_HOLD": ("never", 0, 0),
}
STATES = [
    *STATE_POLICIES,
    "SELVSTENDIG_TIL_INFOTRYGD",
    "avsluttet",
    "START ",
    "",
    "📎",
    "\uff21",
]
STATUSES = [*PAYMENT_POLICIES, "PAID"]
DAYS = [
    (1, 20),
    (2, 5),
    (2, 19),
    (2, 23),
    (2, 26),
    (3, 2),
    (3, 9),
    (3, 13),
    (3, 16),
    (3, 25),
]
DAYS += [(3, 31), (4, 1), (4, 8), (4, 14), (4, 15)]
SECONDS = [
    0,
    3600,
    3900,
    5400,
    7200,
    9000,
    21599,
    21600,
    43200,
    50400,
    75599,
    77400,
    86399,
]
NANOS = [0, 0, 0, 0, 0, 1, 999, 1000, 500_000_000, 999_999_999]
MALFORMED_MESSAGES = [None, "", " ", "null", "[]", '{"a":', "{} {}", '"text"', "blåbær"]
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<timestamp_ntz>": pa.list_(pa.timestamp("us")),
}
TABLES = [table for table in vars(schemas).values() if isinstance(table, schemas.Table)]


def write_empty_tables(output_dir):
    return _write_tables(output_dir, {table: [] for table in TABLES})


def write_table(path, table, rows, **extra_columns):
    fields = [
        (name, ARROW_TYPES[data_type])
        for name, data_type in {**table.columns, **extra_columns}.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), path)


def _write_tables(output_dir, rows_by_table):
    for table, rows in rows_by_table.items():
        deprecated_columns = (
            {"aktor_id": "string"} if table.name.startswith("legacy") else {}
        )
        write_table(
            output_dir / f"{table.name}.parquet", table, rows, **deprecated_columns
        )
    return str(output_dir)
