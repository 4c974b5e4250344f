"""Explicit schemas for every table the library reads. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

# Row lineage: the store version that ingested the source record, plus the record's kind and
# position. ``number`` is a seq, an offset or a change ID.
ORIGIN_TYPE = (
    "struct<version:int,kind:string,topic_partition:int,number:bigint,position:int>"
)


@dataclass(frozen=True, eq=False)
class Table:
    """A named table schema.

    ``optional`` columns may be missing from files, in which case they are read as null. The store
    sorts each file by ``sort_by``, so that a filter on that column skips most Parquet pages.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    sort_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def schedule(self) -> Table:
        """This table's schema with ``payload`` replaced by an optional ``origin`` column."""
        columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if name != "payload"
        }
        return replace(self, columns=columns).with_optional(origin=ORIGIN_TYPE)

    def with_optional(self, **columns: str) -> Table:
        return replace(
            self, columns=self.columns | columns, optional=(*self.optional, *columns)
        )


MESSAGE_LOG = Table(
    "message_log",
    {
        "seq": "bigint",
        "msg_key": "string",
        "msg_value": "string",
        "arrived_at": "timestamp",
    },
    key=("seq",),
)

TOPIC_RECORDS = Table(
    "topic_records",
    {
        "topic_offset": "bigint",
        "topic_partition": "int",
        "msg_key": "string",
        "msg_value": "string",
        "arrived_at": "timestamp",
    },
    key=("topic_partition", "topic_offset"),
)

CASES = Table(
    "stored_cases",
    {
        "case_id": "string",
        "person_id": "string",
        "employer_id": "string",
        "state": "string",
        "needs_recompute": "boolean",
        "created_at": "timestamp",
        "changed_at": "timestamp_ntz",
        "changed_nanos": "bigint",
        "next_reminder_at": "timestamp_ntz",
        "reminder_count": "int",
        "payload": "string",
        "last_sent_at": "timestamp_ntz",
    },
    key=("case_id",),
    optional=("last_sent_at",),
    sort_by="next_reminder_at",
)

PERSONS = Table(
    "stored_persons",
    {
        "person_id": "string",
        "last_activity_at": "timestamp_ntz",
        "next_reminder_at": "timestamp_ntz",
    },
    key=("person_id",),
    sort_by="next_reminder_at",
)

PAYMENTS = Table(
    "stored_payments",
    {
        "payment_id": "string",
        "person_id": "string",
        "employer_id": "string",
        "payment_type": "string",
        "status": "string",
        "changed_at": "timestamp_ntz",
        "changed_nanos": "bigint",
        "next_reminder_at": "timestamp_ntz",
        "reminder_count": "int",
        "payload": "string",
        "created_at": "timestamp_ntz",
        "last_sent_at": "timestamp_ntz",
    },
    key=("payment_id",),
    optional=("last_sent_at",),
    sort_by="next_reminder_at",
)

_POLICY_COLUMNS = {"policy": "string", "min_hours": "int", "max_hours": "int"}
STATE_POLICIES = Table(
    "state_policies", {"state": "string", **_POLICY_COLUMNS}, ("state",)
)
PAYMENT_POLICIES = Table(
    "payment_policies", {"status": "string", **_POLICY_COLUMNS}, ("status",)
)

PAYMENT_CHANGES = Table(
    "payment_changes",
    {
        "change_id": "bigint",
        "payment_id": "string",
        "person_id": "string",
        "employer_id": "string",
        "payment_type": "string",
        "status": "string",
        "changed_at": "timestamp_ntz",
        "changed_nanos": "bigint",
        "payload": "string",
        "arrived_at": "timestamp",
    },
)

SENT_REMINDERS = Table(
    "sent_reminders",
    {
        "reminder_id": "bigint",
        "case_id": "string",
        "person_id": "string",
        "employer_id": "string",
        "state": "string",
        "changed_at": "timestamp_ntz",
        "reminder_number": "int",
        "sent_at": "timestamp_ntz",
    },
)

REMINDER_FEEDBACK = Table(
    "reminder_feedback",
    {
        "feedback_id": "bigint",
        "case_id": "string",
        "state": "string",
        "changed_at": "timestamp_ntz",
        "changed_nanos": "bigint",
        "received_at": "timestamp_ntz",
    },
)

REMINDER_TRIALS = Table(
    "reminder_trials",
    {
        "trial_id": "bigint",
        "state": "string",
        "entered_at": "timestamp_ntz",
        "delay_percent": "int",
        "backoff_percent": "int",
        "sent_at": "array<timestamp_ntz>",
        "ended_at": "timestamp_ntz",
        "discarded": "boolean",
    },
)

# Legacy database schemas. The retired aktor_id column is omitted, so files are read the same way
# with or without it.
LEGACY_CASES = Table(
    "legacy_cases",
    {
        "id": "bigint",
        "fnr": "string",
        "organisasjonsnummer": "string",
        "vedtaksperiode_id": "string",
        "skal_reberegnes": "boolean",
        "tilstand": "string",
        "opprettet": "timestamp",
        "endringstidspunkt": "timestamp_ntz",
        "endringstidspunkt_nanos": "bigint",
        "neste_paminnelsetidspunkt": "timestamp_ntz",
        "antall_ganger_paminnet": "int",
        "data": "string",
    },
)

LEGACY_PERSONS = Table(
    "legacy_persons",
    {
        "fnr": "bigint",
        "siste_aktivitet": "timestamp_ntz",
        "neste_paminnelsetidspunkt": "timestamp_ntz",
    },
)

LEGACY_PAYMENTS = Table(
    "legacy_payments",
    {
        "id": "string",
        "fnr": "string",
        "orgnr": "string",
        "type": "string",
        "status": "string",
        "endringstidspunkt": "timestamp_ntz",
        "endringstidspunkt_nanos": "int",
        "neste_paminnelsetidspunkt": "timestamp_ntz",
        "antall_ganger_paminnet": "int",
        "data": "string",
        "opprettet": "timestamp_ntz",
    },
)
