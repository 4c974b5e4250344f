"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casewatch.functions.wire import ALL_KINDS
from casewatch.operators import deadlines, legacy
from casewatch.plans import (
    cases,
    landing,
    maintenance,
    payments,
    persons,
    reminders,
    weekly_merge,
)
from casewatch.plans.topic_merge import merge_topic_by_week
from casewatch.queries.catalogue import all_queries
from casewatch.schemas import (
    MESSAGE_LOG,
    PAYMENT_CHANGES,
    PAYMENT_POLICIES,
    REMINDER_FEEDBACK,
    STATE_POLICIES,
    TOPIC_RECORDS,
)
from casewatch.session import build_session
from casewatch.sources.database import Database
from casewatch.sources.events import LogFiles, Topic, read_events
from casewatch.sources.locations import Locations
from casewatch.sources.policies import standard_policies
from casewatch.sources.store import TableStore
from casewatch.sources.tables import read_validated_table, validate_schema
from casewatch.streaming.cases import start_case_service
from casewatch.streaming.database_sync import DatabaseSync
from casewatch.streaming.handlers import CombinedBatchHandler
from casewatch.streaming.messages import start_routing, start_unknown_state_alerts
from casewatch.streaming.persons import start_idle_reminders
from casewatch.streaming.relay import start_relay
from casewatch.streaming.runner import StreamSettings

_LEGACY_LAYOUTS = dict(
    zip(("cases", "persons", "payments"), legacy.OLD_LAYOUTS, strict=True)
)
_OPTIONS = {
    "table": {"choices": list(_LEGACY_LAYOUTS)},
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "see list-queries",
    },
    "--site": {"required": True, "help": "root folder of the installation"},
    "--outbox": {"help": "folder for outgoing messages (default: SITE/outbox)"},
    "--quarantine": {"help": "folder for rejected rows (default: SITE/quarantine)"},
    "--log": {
        "required": True,
        "help": "folder of log files, or kafka://SERVERS/TOPIC for streams",
    },
    "--log-format": {"choices": ["parquet", "json"], "default": "parquet"},
    "--input": {"required": True, "help": "Parquet table to read"},
    "--output": {
        "required": True,
        "help": "folder to write, or kafka://SERVERS/TOPIC for relay",
    },
    "--data": {"required": True, "help": "folder with one Parquet table per name"},
    "--policies": {
        "help": "Parquet table of state policies (default: the standard ones)"
    },
    "--payment-policies": {
        "required": True,
        "help": "Parquet table of payment policies",
    },
    "--seed": {"type": int, "default": 0, "help": "seed of the deadline draws"},
    "--at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "time on the Oslo clock",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "take only what was available before",
    },
    "--kinds": {"nargs": "+", "choices": ALL_KINDS, "default": ALL_KINDS},
    "--day": {"required": True, "type": date.fromisoformat},
    "--cycle-days": {"type": int, "default": 30},
    "--idle-days": {"type": float, "default": 7},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--batch-records": {"help": "most records of a topic in one batch"},
    "--batch-bytes": {"help": "most bytes of log files in one batch"},
    "--feedback": {
        "required": True,
        "help": "folder of Parquet files with not-reminded replies",
    },
    "--topic": {
        "required": True,
        "help": "kafka://SERVERS/TOPIC, or a Parquet table of records",
    },
    "--interval": {
        "help": 'such as "1 minute" (default: work through what is there and stop)'
    },
}
_SITE_OPTIONS = ("--site", "--outbox", "--quarantine")
_LOG_OPTIONS = ("--log", "--log-format")
_POLICY_OPTIONS = ("--policies", "--seed")
_PAYMENT_POLICY_OPTIONS = ("--payment-policies", "--seed")
_STREAM_OPTIONS = ("--checkpoint", "--interval", "--batch-records", "--batch-bytes")


class Inputs(Namespace):
    """Parsed command-line options, with helpers that build a job's inputs from them."""

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    def locations(self) -> Locations:
        defaults = Locations.under(self.spark, self.site)
        return replace(
            defaults,
            outbox=self.outbox or defaults.outbox,
            quarantine=self.quarantine or defaults.quarantine,
        )

    def messages(self) -> DataFrame:
        if self.log_format == "parquet":
            validate_schema(self.spark.read.parquet(self.log), MESSAGE_LOG)
        return read_events(self.spark, LogFiles(self.log, self.log_format))

    def records(self) -> DataFrame:
        source = _parse_endpoint(self.topic, "parquet")
        if isinstance(source, Topic):
            return read_events(self.spark, source)
        return read_validated_table(self.spark, TOPIC_RECORDS, source.path)

    def case_rules(self) -> deadlines.Rules:
        if self.policies is None:
            return deadlines.case_rules(standard_policies(self.spark), self.seed)
        return deadlines.case_rules(
            read_validated_table(self.spark, STATE_POLICIES, self.policies), self.seed
        )

    def payment_rules(self) -> deadlines.Rules:
        policies_df = read_validated_table(
            self.spark, PAYMENT_POLICIES, self.payment_policies
        )
        return deadlines.payment_rules(policies_df, self.seed)

    def stream_settings(self) -> StreamSettings:
        return StreamSettings(self.checkpoint, self.interval)

    def run_stream(
        self, start_query: Callable[..., StreamingQuery], *extra_dfs: DataFrame
    ) -> None:
        limits = dict(
            maxOffsetsPerTrigger=self.batch_records, maxBytesPerTrigger=self.batch_bytes
        )
        options = {name: limit for name, limit in limits.items() if limit}
        source = replace(_parse_endpoint(self.log, self.log_format), options=options)
        log_df = read_events(self.spark, source, streaming=True)
        start_query(log_df, *extra_dfs, self.stream_settings()).awaitTermination()


def adopt(given: Inputs) -> None:
    """Initialize a state table from existing Parquet files."""
    given.locations().store.adopt({_LEGACY_LAYOUTS[given.table].present: given.input})


def migrate(given: Inputs) -> None:
    """Initialize a state table from an export in the legacy database schema."""
    maintenance.migrate_legacy_export(
        given.locations(), given.input, _LEGACY_LAYOUTS[given.table]
    )


def serve(given: Inputs) -> None:
    """Run the service: update the case table from a stream and send reminders."""
    given.run_stream(partial(start_case_service, given.locations(), given.case_rules()))


def serve_all(given: Inputs) -> None:
    """Run the service with all handlers, including feedback, person tracking and idle reminders."""
    handler = CombinedBatchHandler(
        given.locations(), given.case_rules(), timedelta(days=given.idle_days)
    )
    feedback_df = given.spark.readStream.schema(REMINDER_FEEDBACK.ddl).parquet(
        given.feedback
    )
    given.run_stream(handler.start, feedback_df)
    handler.finish()


def sync_database(given: Inputs) -> None:
    """Run the service against the database configured by the DATABASE_* environment variables."""
    database = Database.from_environment(os.environ)
    idle_timeout = timedelta(days=given.idle_days)
    sync = DatabaseSync(
        given.locations(),
        database,
        given.case_rules(),
        given.payment_rules(),
        idle_timeout,
    )
    given.run_stream(sync.start)


def route(given: Inputs) -> None:
    """Route each streamed message to the directory for its kind, or to quarantine."""
    given.run_stream(partial(start_routing, given.locations()))


def watch_idle(given: Inputs) -> None:
    """Stream reminders for persons with no recent case activity."""
    idle_timeout = timedelta(days=given.idle_days)
    given.run_stream(partial(start_idle_reminders, given.locations(), idle_timeout))


def watch_states(given: Inputs) -> None:
    """Stream one alert per day for each state without a reminder rule."""
    store = given.locations().store
    rules = given.case_rules()
    given.run_stream(partial(start_unknown_state_alerts, store, given.output, rules))


def catch_up(given: Inputs) -> None:
    """Apply new messages to the case table and send reminders for due cases."""
    cases.catch_up_and_remind(
        given.locations(), given.messages(), given.case_rules(), given.at
    )


def merge_weeks(given: Inputs) -> None:
    """Commit one version of the case table per week of new messages."""
    weekly_merge.merge_log_by_week(
        given.locations(), given.messages(), given.case_rules()
    ).show()


def merge_topic(given: Inputs) -> None:
    """Catch up from a topic, resuming each partition from its own offset."""
    merge_topic_by_week(given.locations(), given.records(), given.case_rules()).show()


def handle(given: Inputs) -> None:
    """Apply the selected message kinds from a topic, resuming each kind from its own offsets."""
    kinds = tuple(kind for kind in ALL_KINDS if kind in given.kinds)
    cases.catch_up(
        given.locations(), given.records(), given.case_rules(), given.until, kinds
    )


def person_day(given: Inputs) -> None:
    """Track a day's activity on a topic, remind idle persons and request the day's snapshots."""
    idle_timeout = timedelta(days=given.idle_days)
    persons.run_daily_person_job(
        given.locations(), given.records(), given.day, idle_timeout, given.cycle_days
    )


def rebuild(given: Inputs) -> None:
    """Rebuild the case table from the full message log."""
    cases.rebuild_cases(given.locations(), given.messages(), given.case_rules())


def apply_feedback(given: Inputs) -> None:
    """Correct cases using feedback that a reminder did not apply."""
    feedback_df = read_validated_table(given.spark, REMINDER_FEEDBACK, given.input)
    cases.apply_not_reminded(given.locations(), feedback_df, given.case_rules())


def flag_outdated(given: Inputs) -> None:
    """Flag cases whose deadline no longer matches their policy."""
    cases.flag_outdated_deadlines(given.locations().store, given.case_rules())


def recompute(given: Inputs) -> None:
    """Recompute deadlines for flagged cases."""
    cases.recompute_flagged(given.locations().store, given.case_rules())


def archive(given: Inputs) -> None:
    """Archive cases that reached a terminal state before the cutoff time."""
    cases.archive_terminal_cases(given.locations().store, given.output, given.at)


def track_persons(given: Inputs) -> None:
    """Update each person's latest activity and idle deadline."""
    persons.track_person_activity(
        given.locations().store, given.messages(), timedelta(days=given.idle_days)
    )


def track_payments(given: Inputs) -> None:
    """Merge status changes into the payment table."""
    changes_df = read_validated_table(given.spark, PAYMENT_CHANGES, given.input)
    payments.merge_payment_changes(given.locations(), changes_df, given.payment_rules())


def remind_cases(given: Inputs) -> None:
    """Send reminders for due cases."""
    reminders.send_case_reminders(given.locations(), given.case_rules(), given.at)


def remind_persons(given: Inputs) -> None:
    """Send reminders for persons past their idle deadline."""
    reminders.send_person_reminders(given.locations(), given.at)


def remind_payments(given: Inputs) -> None:
    """Send reminders for due payments."""
    reminders.send_payment_reminders(given.locations(), given.payment_rules(), given.at)


def request_snapshots(given: Inputs) -> None:
    """Publish the reconciliation requests scheduled for the given day."""
    persons.request_reconciliation(
        given.locations(), given.messages(), given.day, given.cycle_days
    )


def back_up(given: Inputs) -> None:
    """Back up the latest version of the three state tables to another store."""
    store = given.locations().store
    version = store.latest_version()
    tables = {table: store.read(table, version) for table in maintenance.STATE_TABLES}
    maintenance.save_tables(TableStore(given.spark, given.output), tables)


def land(given: Inputs) -> None:
    """Ingest log files into a table partitioned by kind and day."""
    landing.land_message_log(
        given.spark, LogFiles(given.log, given.log_format), given.output
    )


def relay(given: Inputs) -> None:
    """Publish outbox messages to a Kafka topic or a directory of JSON Lines files."""
    sink = _parse_endpoint(given.output, "json")
    start_relay(
        given.spark, given.locations().outbox, sink, given.stream_settings()
    ).awaitTermination()


def query(given: Inputs) -> None:
    """Run a query on a directory of tables and write its result as Parquet."""
    all_queries()[given.name](given.spark, given.data).write.parquet(given.output)


def list_queries(_: Inputs) -> None:
    """List the available queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


_COMMANDS: dict[Callable[[Inputs], None], tuple[str, ...]] = {
    adopt: ("table", *_SITE_OPTIONS, "--input"),
    migrate: ("table", *_SITE_OPTIONS, "--input"),
    serve: (*_SITE_OPTIONS, *_LOG_OPTIONS, *_POLICY_OPTIONS, *_STREAM_OPTIONS),
    serve_all: (
        *_SITE_OPTIONS,
        *_LOG_OPTIONS,
        *_POLICY_OPTIONS,
        *_STREAM_OPTIONS,
        "--feedback",
        "--idle-days",
    ),
    sync_database: (
        *_SITE_OPTIONS,
        *_LOG_OPTIONS,
        *_POLICY_OPTIONS,
        *_STREAM_OPTIONS,
        "--payment-policies",
        "--idle-days",
    ),
    route: (*_SITE_OPTIONS, *_LOG_OPTIONS, *_STREAM_OPTIONS),
    watch_idle: (*_SITE_OPTIONS, *_LOG_OPTIONS, *_STREAM_OPTIONS, "--idle-days"),
    watch_states: (
        *_SITE_OPTIONS,
        *_LOG_OPTIONS,
        *_POLICY_OPTIONS,
        *_STREAM_OPTIONS,
        "--output",
    ),
    catch_up: (*_SITE_OPTIONS, *_LOG_OPTIONS, *_POLICY_OPTIONS, "--at"),
    merge_weeks: (*_SITE_OPTIONS, *_LOG_OPTIONS, *_POLICY_OPTIONS),
    merge_topic: (*_SITE_OPTIONS, "--topic", *_POLICY_OPTIONS),
    handle: (*_SITE_OPTIONS, "--topic", *_POLICY_OPTIONS, "--kinds", "--until"),
    person_day: (*_SITE_OPTIONS, "--topic", "--day", "--idle-days", "--cycle-days"),
    rebuild: (*_SITE_OPTIONS, *_LOG_OPTIONS, *_POLICY_OPTIONS),
    apply_feedback: (*_SITE_OPTIONS, "--input", *_POLICY_OPTIONS),
    flag_outdated: (*_SITE_OPTIONS, *_POLICY_OPTIONS),
    recompute: (*_SITE_OPTIONS, *_POLICY_OPTIONS),
    archive: (*_SITE_OPTIONS, "--output", "--at"),
    track_persons: (*_SITE_OPTIONS, *_LOG_OPTIONS, "--idle-days"),
    track_payments: (*_SITE_OPTIONS, "--input", *_PAYMENT_POLICY_OPTIONS),
    remind_cases: (*_SITE_OPTIONS, *_POLICY_OPTIONS, "--at"),
    remind_persons: (*_SITE_OPTIONS, "--at"),
    remind_payments: (*_SITE_OPTIONS, *_PAYMENT_POLICY_OPTIONS, "--at"),
    request_snapshots: (*_SITE_OPTIONS, *_LOG_OPTIONS, "--day", "--cycle-days"),
    back_up: (*_SITE_OPTIONS, "--output"),
    land: (*_LOG_OPTIONS, "--output"),
    relay: (*_SITE_OPTIONS, "--output", "--checkpoint", "--interval"),
    query: ("name", "--data", "--output"),
    list_queries: (),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="casewatch", description="Track cases and send reminders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command_fn, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command_fn.__name__.replace("_", "-"),
            help=command_fn.__doc__,
            description=command_fn.__doc__,
        )
        subparser.set_defaults(run=command_fn)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    context = parser.parse_args(argv, Inputs())
    context.run(context)


def _parse_endpoint(address: str, file_format: str) -> LogFiles | Topic:
    if not address.startswith("kafka://"):
        return LogFiles(address, file_format)
    servers, _, topic = address.removeprefix("kafka://").partition("/")
    return Topic(servers, topic)
