"""Parse raw messages into typed rows: route, validate, and explode into upserts and deletes.

Apart from ``parse_batch``, nothing here shuffles or holds state, so it also works on streaming
DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions import wire
from casewatch.functions.columns import with_pushdown_barrier
from casewatch.functions.formats import parse_local_time, nano_of_second
from casewatch.functions.problems import has_problems
from casewatch.functions.wire import ALL_KINDS, CHANGE, SNAPSHOT, Kinds
from casewatch.operators.bitmaps import build_bitmaps
from casewatch.operators.skew import join_materialized
from casewatch.operators.topic import is_topic, assign_topic_seq
from casewatch.schemas import MESSAGE_LOG, TOPIC_RECORDS, Table
from casewatch.sources.scratch import materialize, materialize_with_metric

_DEAD_LETTER_COLUMNS = ("msg_key", "msg_value", "problems")


@dataclass(frozen=True)
class ParsedBatch:
    """A raw ``log`` and its materialized ``parsed`` form.

    ``parsed`` has one row per mutation, or a single row for a message without mutations. Payloads
    stay in the log because few upserts end up being applied. ``last_seq`` is the ``seq`` of the last
    routed message. ``arrivals`` has the ``seq`` and ``arrived_at`` of all messages, including
    unrouted ones.
    """

    log: DataFrame
    kinds: Kinds
    parsed: DataFrame
    last_seq: int | None
    arrivals: DataFrame

    @property
    def source(self) -> Table:
        return TOPIC_RECORDS if is_topic(self.log) else MESSAGE_LOG

    @property
    def mutations(self) -> DataFrame:
        return self.parsed.filter("action IS NOT NULL").drop(
            *_DEAD_LETTER_COLUMNS, "snapshot_at"
        )

    @property
    def changes(self) -> DataFrame:
        """The valid state changes, in the same form as ``project_state_changes`` returns."""
        return self.mutations.filter("kind = 'change'").drop(
            "position", "kind", "action"
        )

    @property
    def deleted_cases(self) -> DataFrame:
        """The distinct ids of cases deleted by a discard or a snapshot."""
        return self.mutations.filter("action = 'delete'").select("case_id").distinct()

    @property
    def snapshots(self) -> DataFrame:
        """One row per valid snapshot, including empty snapshots."""
        headers = self.parsed.filter(
            "snapshot_at IS NOT NULL AND coalesce(position, 0) = 0"
        )
        return headers.select("seq", "person_id", "snapshot_at", "arrived_at")

    @property
    def rejected(self) -> DataFrame:
        """The raw invalid messages with their ``problems``, shuffled to avoid small output files."""
        invalid = self.parsed.filter("msg_value IS NOT NULL")
        dead_letters = invalid.select(*self.source.columns, "problems")
        # Only topic records can contain duplicates.
        return (
            dead_letters.distinct()
            if is_topic(self.log)
            else dead_letters.hint("rebalance", "seq")
        )

    def in_order(self) -> ParsedBatch:
        """Return the batch with a globally ordered ``seq``, which topic offsets don't provide."""
        if not is_topic(self.log):
            return self
        global_order = assign_topic_seq(self.log)
        parsed = join_materialized(
            self.parsed.drop("seq"), global_order.drop("arrived_at"), self.source.key
        )
        return replace(self, parsed=materialize(parsed), arrivals=global_order)

    def payloads(self, upsert_keys: DataFrame) -> Iterator[DataFrame]:
        """Yield the ``payload`` of the requested upserts, in chunks.

        ``upsert_keys`` must be materialized and identifies upserts by source key, kind and position.
        Bitmaps filter the messages at the scan and then their elements, so no payload is shuffled.
        Each chunk has its own broadcast, so compute them one at a time. Duplicate topic records are
        not removed.
        """
        *partition_columns, offset_column = key_columns = self.source.key
        candidates = prune_kind_partitions(self.log, self.kinds).select(
            *key_columns, "msg_value"
        )
        exploded_payloads = F.posexplode(wire.message_payloads(self.kinds)).alias(
            "position", "payload"
        )
        for bitmap in build_bitmaps(
            upsert_keys.select(*key_columns, "kind", "position"), offset_column
        ):
            matched = bitmap.keep(candidates, partition_columns, adding=["kind"])
            yield bitmap.keep(
                matched.select(*key_columns, "kind", exploded_payloads),
                [*partition_columns, "position"],
            )


def prune_kind_partitions(log: DataFrame, kinds: Kinds) -> DataFrame:
    """Prune a log partitioned by ``kind`` to the given kinds; return any other log unchanged."""
    return log.filter(F.col("kind").isin(*kinds)) if "kind" in log.columns else log


def classify_events(log: DataFrame, kinds_to_parse: Kinds = ()) -> DataFrame:
    """Parse every message once, adding its ``kind`` and its typed ``fields``."""
    fields = with_pushdown_barrier(wire.message_fields(kinds_to_parse))
    return log.withColumn("fields", fields).withColumn("kind", wire.message_kind())


def route_events(log: DataFrame, kinds: Kinds = ALL_KINDS) -> DataFrame:
    """Keep messages of the given kinds. The topic is shared, so others are skipped silently."""
    candidates = prune_kind_partitions(log, kinds).filter(wire.might_be(kinds))
    return classify_events(candidates, kinds).filter(F.col("kind").isin(*kinds))


def validate_events(log: DataFrame, kinds: Kinds = ALL_KINDS) -> DataFrame:
    """Return the routed messages with their validation errors, if any, in ``problems``."""
    return route_events(log, kinds).withColumn("problems", wire.message_problems(kinds))


def filter_valid_events(log: DataFrame, kinds: Kinds = ALL_KINDS) -> DataFrame:
    return validate_events(log, kinds).filter(~has_problems())


def get_dead_letters(log: DataFrame, kinds: Kinds = ALL_KINDS) -> DataFrame:
    """Return the invalid messages in full. One invalid element rejects the whole snapshot."""
    return validate_events(log, kinds).filter(has_problems()).drop("fields")


def project_state_changes(log: DataFrame) -> DataFrame:
    """Return one typed row per valid change, including re-sent duplicates."""
    return filter_valid_events(log, (CHANGE,)).select(
        "seq", *change_columns(), "arrived_at"
    )


def change_columns() -> list[Column]:
    """Return the id, state and change time columns of a routed change."""
    return [
        wire.get_field("vedtaksperiodeId").alias("case_id"),
        wire.get_field("fødselsnummer").alias("person_id"),
        wire.get_field("organisasjonsnummer").alias("employer_id"),
        wire.get_field("gjeldendeTilstand").alias("state"),
        *_parse_change_time(wire.get_field("@opprettet")),
    ]


def mutations(log: DataFrame, kinds: Kinds = ALL_KINDS) -> DataFrame:
    """Return one row per upsert or delete in valid messages; ``(seq, position)`` is the log order."""
    return _build_mutation_rows(
        filter_valid_events(log, kinds), F.posexplode(wire.message_mutations(kinds))
    )


def extract_mutations_with_payloads(
    log: DataFrame, kinds: Kinds = ALL_KINDS
) -> DataFrame:
    """Return ``mutations`` with each upsert's full message or snapshot element as ``payload``."""
    with_payloads = F.zip_with(
        wire.message_mutations(kinds),
        wire.message_payloads(kinds),
        lambda mutation, payload: mutation.withField("payload", payload),
    )
    return _build_mutation_rows(
        filter_valid_events(log, kinds),
        F.posexplode(with_payloads),
        F.col("mutation.payload"),
    )


def extract_upserts(log: DataFrame) -> DataFrame:
    """Return the upserts from valid changes and from the active cases of valid snapshots."""
    return mutations(log, (CHANGE, SNAPSHOT)).filter("action = 'upsert'")


def materialize_mutations(log: DataFrame) -> DataFrame:
    """Materialize all mutations for reports that read them repeatedly."""
    return materialize(mutations(log))


def flatten_active_cases(log: DataFrame) -> DataFrame:
    """Return one upsert per active case in a valid snapshot, with that element as its payload."""
    return extract_mutations_with_payloads(log, (SNAPSHOT,)).filter("action = 'upsert'")


def flatten_discarded_cases(log: DataFrame) -> DataFrame:
    """Return one delete per discarded case in a valid snapshot, regardless of state and time."""
    deletes = mutations(log, (SNAPSHOT,)).filter("action = 'delete'")
    return deletes.drop("state", "changed_at", "changed_nanos")


def flatten_snapshot_payments(log: DataFrame) -> DataFrame:
    """Return one row per payment listed in a valid snapshot."""
    exploded_payments = F.posexplode(wire.extract_snapshot_payments()).alias(
        "position", "payment"
    )
    return (
        filter_valid_events(log, (SNAPSHOT,))
        .select("seq", exploded_payments)
        .select(
            "seq",
            "position",
            F.expr("payment.id AS payment_id"),
            "payment.status",
            *_parse_change_time(F.col("payment.oppdatert")),
        )
    )


def parse_batch(
    log: DataFrame, kinds: Kinds = ALL_KINDS, where: Column | str = "true"
) -> ParsedBatch:
    """Split a log into mutations and rejected messages in one pass.

    ``where`` may reference a message's ``kind``. Topic records keep their partition and offset,
    and need ``ParsedBatch.in_order`` before they are replayed.
    """
    topic_keys = TOPIC_RECORDS.key if is_topic(log) else ()
    log = (
        log.selectExpr(*TOPIC_RECORDS.columns, "topic_offset AS seq")
        if topic_keys
        else log
    )
    routed = route_events(log, kinds).filter(where)
    validated = routed.withColumn(
        "problems", with_pushdown_barrier(wire.message_problems(kinds))
    )
    exploded_mutations = F.posexplode_outer(
        F.when(~has_problems(), wire.message_mutations(kinds))
    )
    dead_letter_columns = (
        F.when(has_problems(), F.col(name)).alias(name) for name in _DEAD_LETTER_COLUMNS
    )
    created_at = (
        wire.get_field("@opprettet") if SNAPSHOT in kinds else F.expr("string(NULL)")
    )
    is_valid_snapshot = (F.col("kind") == SNAPSHOT) & ~has_problems()
    snapshot_at = F.when(is_valid_snapshot, parse_local_time(created_at)).alias(
        "snapshot_at"
    )
    parsed = _build_mutation_rows(
        validated,
        exploded_mutations,
        snapshot_at,
        *dead_letter_columns,
        *map(F.col, topic_keys),
    )
    return ParsedBatch(
        log, kinds, *materialize_with_metric(parsed, "max(seq)"), arrivals=log
    )


def _build_mutation_rows(
    messages: DataFrame, exploded_mutations: Column, *extra_columns: Column
) -> DataFrame:
    return messages.select(
        "*", exploded_mutations.alias("position", "mutation")
    ).select(
        "seq",
        "position",
        "kind",
        "mutation.action",
        F.expr("mutation.subject.id AS case_id"),
        wire.get_field("fødselsnummer").alias("person_id"),
        "mutation.employer_id",
        F.expr("mutation.subject.tilstand AS state"),
        *_parse_change_time(F.col("mutation.subject.oppdatert")),
        *extra_columns,
        "arrived_at",
    )


def _parse_change_time(raw_time: Column) -> list[Column]:
    return [
        parse_local_time(raw_time).alias("changed_at"),
        nano_of_second(raw_time).alias("changed_nanos"),
    ]
