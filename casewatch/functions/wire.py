"""Column expressions that parse, validate and extract data from the three supported message kinds.

The expressions read ``msg_value`` and the ``fields`` and ``kind`` columns added by routing. They
are large and constant, so each is cached per process.

Routing parses a message once, including all nested fields, and validation and extraction reuse the
result. Only snapshot payloads need a second parse. Messages with a schema mismatch, or with a
decimal where a string is expected, are reparsed on a slower fallback path.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions import json_text
from casewatch.functions.columns import bind_once
from casewatch.functions.formats import is_local_time, is_uuid
from casewatch.functions.problems import first_problem, empty_problems

CHANGE = "change"
DISCARD = "discard"
SNAPSHOT = "snapshot"
ALL_KINDS = (CHANGE, DISCARD, SNAPSHOT)
Kinds = tuple[str, ...]

# Event name for each message kind.
EVENT_NAMES = {
    CHANGE: "vedtaksperiode_endret",
    DISCARD: "vedtaksperiode_forkastet",
    SNAPSHOT: "person_avstemt",
}

# Required fields and their formats, per kind. A nested mapping describes an array of objects.
TEXT, TIME, UUID = "text", "time", "uuid"
CASE_FIELDS = {"id": TEXT, "tilstand": TEXT, "oppdatert": TIME}
PAYMENT_FIELDS = {"id": TEXT, "type": TEXT, "status": TEXT, "oppdatert": TIME}
REQUIRED_FIELDS = {
    CHANGE: {
        "vedtaksperiodeId": TEXT,
        "fødselsnummer": TEXT,
        "organisasjonsnummer": TEXT,
        "gjeldendeTilstand": TEXT,
        "@opprettet": TIME,
    },
    DISCARD: {"vedtaksperiodeId": TEXT},
    SNAPSHOT: {
        "fødselsnummer": TEXT,
        "@opprettet": TIME,
        "@id": UUID,
        "arbeidsgivere": {
            "organisasjonsnummer": TEXT,
            "vedtaksperioder": CASE_FIELDS,
            "forkastedeVedtaksperioder": CASE_FIELDS,
            "utbetalinger": PAYMENT_FIELDS,
        },
    },
}


def get_field(name: str) -> Column:
    return json_text.unprotect_numbers(F.expr(f"fields.`{name}`"))


@cache
def might_be(kinds: Kinds) -> Column:
    """Cheaply prefilter messages so that most irrelevant ones are never parsed.

    There are no false negatives: a matching message contains either its literal event name or a
    Unicode escape.
    """
    substrings = [*(EVENT_NAMES[kind] for kind in kinds), r"\u"]
    return reduce(or_, map(F.col("msg_value").contains, substrings))


@cache
def message_fields(kinds: Kinds) -> Column:
    """Parse the event name, person ID and fields of ``kinds`` into a struct; null if unparseable."""
    field_specs = {"@event_name": TEXT, "fødselsnummer": TEXT}
    for kind in kinds:
        field_specs |= REQUIRED_FIELDS[kind]
    parsed = json_text.parse_object_lossless(
        F.col("msg_value"),
        _build_schema(field_specs),
        lambda fields: _may_have_reformatted_numbers(fields, field_specs),
    )
    return (
        F.coalesce(parsed, _parse_mismatched_fields(field_specs))
        if SNAPSHOT in kinds
        else parsed
    )


@cache
def message_kind() -> Column:
    kind = F.when(F.isnull("fields"), "unreadable")
    for name, event_name in EVENT_NAMES.items():
        kind = kind.when(get_field("@event_name") == event_name, name)
    return kind.otherwise("other")


@cache
def message_problems(kinds: Kinds) -> Column:
    """Return a problem for every missing or malformed field, including nested fields."""
    return _select_by_kind({kind: _validate_message(kind) for kind in kinds})


@cache
def message_mutations(kinds: Kinds) -> Column:
    """Return the upserts and deletes of a valid message, in the order they must be applied."""
    return _select_by_kind({kind: _build_mutations(kind) for kind in kinds})


@cache
def message_payloads(kinds: Kinds) -> Column:
    """Return one payload per element of ``message_mutations``. Reads ``msg_value`` and ``kind``."""
    flat_payloads = {CHANGE: F.array("msg_value"), DISCARD: F.array(_null_string())}
    return _select_by_kind(
        {
            kind: (
                flat_payloads[kind]
                if kind in flat_payloads
                else _extract_snapshot_payloads()
            )
            for kind in kinds
        }
    )


def extract_snapshot_payments() -> Column:
    """Return the payments of a valid snapshot, flattened in employer order."""
    payments = F.flatten(F.col("fields.arbeidsgivere.utbetalinger"))
    return F.transform(
        payments, lambda payment: _to_string_struct(payment, PAYMENT_FIELDS)
    )


def _may_have_reformatted_numbers(parsed: Column, field_specs: Mapping) -> Column:
    def may_be_reformatted(value: Column, spec: str | Mapping) -> Column:
        if isinstance(spec, Mapping):
            return F.exists(
                value, lambda element: _may_have_reformatted_numbers(element, spec)
            )
        return json_text.may_be_reformatted_number(value)

    text_specs = {
        name: spec for name, spec in field_specs.items() if spec not in (TIME, UUID)
    }
    return reduce(
        or_,
        (may_be_reformatted(parsed[name], spec) for name, spec in text_specs.items()),
    )


def _parse_mismatched_fields(field_specs: Mapping) -> Column:
    """Partially parse valid JSON that doesn't match the schema, and flag the record as corrupt."""
    schema = f"array<struct<{_build_schema(field_specs['arbeidsgivere'])}>>"

    def to_typed_struct(raw_fields: Column) -> Column:
        flagged = raw_fields.withField(
            json_text.CORRUPT_RECORD_FIELD, F.lit("misshapen")
        )
        return flagged.withField(
            "arbeidsgivere", F.from_json(raw_fields["arbeidsgivere"], schema)
        )

    return bind_once(
        json_text.protect_numbers(F.col("msg_value")),
        lambda text: bind_once(
            json_text.parse_object(text, json_text.string_schema(field_specs)),
            to_typed_struct,
        ),
    )


def _select_by_kind(values_by_kind: Mapping[str, Column]) -> Column:
    *branches, (_, result) = values_by_kind.items()
    for kind, value in branches:
        result = F.when(F.col("kind") == kind, value).otherwise(result)
    return result


@cache
def _validate_message(kind: str) -> Column:
    field_specs = REQUIRED_FIELDS[kind]
    if kind != SNAPSHOT:
        return _validate_object(F.col("fields"), field_specs, F.lit(""))
    # Fast path: nearly every snapshot passes on its typed fields. Only the rest are reparsed level
    # by level, which distinguishes missing arrays from malformed ones and gives element indexes.
    parsed = F.col("fields")
    is_valid = F.isnull(parsed[json_text.CORRUPT_RECORD_FIELD]) & _has_required_fields(
        parsed, field_specs
    )
    return F.when(is_valid, empty_problems()).otherwise(
        _validate_required_fields(field_specs)
    )


def _validate_required_fields(field_specs: Mapping) -> Column:
    marked_json = json_text.mark_bracket_strings(F.col("msg_value"))
    return bind_once(
        F.from_json(marked_json, json_text.string_schema(field_specs)),
        lambda fields: _validate_object(fields, field_specs, F.lit("")),
    )


def _build_schema(field_specs: Mapping) -> str:
    def data_type(spec: str | Mapping) -> str:
        return (
            f"array<struct<{_build_schema(spec)}>>"
            if isinstance(spec, Mapping)
            else "string"
        )

    return ", ".join(
        f"`{name}` {data_type(spec)}" for name, spec in field_specs.items()
    )


def _has_required_fields(parsed: Column, field_specs: Mapping) -> Column:
    def is_valid(value: Column, spec: str | Mapping) -> Column:
        if isinstance(spec, Mapping):
            return F.forall(value, lambda element: _has_required_fields(element, spec))
        return F.isnotnull(value) if spec == TEXT else _matches_format(value, spec)

    return reduce(
        and_, (is_valid(parsed[name], spec) for name, spec in field_specs.items())
    )


def _validate_object(fields: Column, field_specs: Mapping, prefix: Column) -> Column:
    problems = []
    for name, spec in field_specs.items():
        value = fields[name]
        path = F.concat(prefix, F.lit(name))
        checks = {"missing": F.isnull(value)}
        if spec != TEXT:
            checks["malformed"] = ~_matches_format(value, spec)
        problems.append(first_problem(path, checks))
        if isinstance(spec, Mapping):
            problems.append(_validate_array_elements(value, spec, path))
    return F.concat(*problems)


def _matches_format(value: Column, spec: str | Mapping) -> Column:
    if isinstance(spec, Mapping):
        return value.startswith("[")
    return is_local_time(value) if spec == TIME else is_uuid(value)


def _validate_array_elements(
    value: Column, field_specs: Mapping, path: Column
) -> Column:
    def validate_element(element: Column, index: Column) -> Column:
        prefix = F.concat(path, F.lit("["), index.cast("string"), F.lit("]."))
        return _validate_object(element, field_specs, prefix)

    problems = F.flatten(
        F.transform(
            json_text.parse_array_elements(value, field_specs), validate_element
        )
    )
    return F.when(value.startswith("[") & (value != "[]"), problems).otherwise(
        empty_problems()
    )


@cache
def _build_mutations(kind: str) -> Column:
    if kind == SNAPSHOT:
        return F.flatten(F.transform("fields.arbeidsgivere", _employer_mutations))
    if kind == DISCARD:
        return F.array(_delete_mutation(get_field("vedtaksperiodeId"), _null_string()))
    case = _case_struct(
        get_field("vedtaksperiodeId"),
        get_field("gjeldendeTilstand"),
        get_field("@opprettet"),
    )
    return F.array(_mutation_struct("upsert", case, get_field("organisasjonsnummer")))


def _employer_mutations(employer: Column) -> Column:
    employer_id = json_text.unprotect_numbers(employer["organisasjonsnummer"])

    def to_upsert(element: Column) -> Column:
        return _mutation_struct(
            "upsert", _to_string_struct(element, CASE_FIELDS), employer_id
        )

    def to_delete(element: Column) -> Column:
        return _delete_mutation(json_text.unprotect_numbers(element["id"]), employer_id)

    return F.concat(
        F.transform(employer["vedtaksperioder"], to_upsert),
        F.transform(employer["forkastedeVedtaksperioder"], to_delete),
    )


def _extract_snapshot_payloads() -> Column:
    def extract_employer_payloads(employer: Column) -> Column:
        active_payloads = F.transform(
            employer["vedtaksperioder"], json_text.restore_numbers
        )
        return F.concat(
            active_payloads,
            F.array_repeat(
                _null_string(), F.size(employer["forkastedeVedtaksperioder"])
            ),
        )

    schema = "array<struct<vedtaksperioder array<string>, forkastedeVedtaksperioder array<string>>>"
    protected_json = json_text.protect_numbers(F.col("msg_value"))
    employers = bind_once(
        json_text.parse(protected_json, f"arbeidsgivere {schema}"),
        lambda parsed: F.when(
            F.isnull(parsed[json_text.CORRUPT_RECORD_FIELD]), parsed["arbeidsgivere"]
        ),
    )
    return F.flatten(
        F.transform(
            F.coalesce(employers, _parse_last_employers(protected_json, schema)),
            extract_employer_payloads,
        )
    )


def _parse_last_employers(text: Column, schema: str) -> Column:
    """Parse the last value of a duplicate employers key whose first value mismatches the schema."""
    return F.from_json(
        F.from_json(text, "arbeidsgivere string")["arbeidsgivere"], schema
    )


def _to_string_struct(element: Column, names: Iterable[str]) -> Column:
    return F.struct(
        *(json_text.unprotect_numbers(element[name]).alias(name) for name in names)
    )


def _delete_mutation(case_id: Column, employer_id: Column) -> Column:
    return _mutation_struct(
        "delete", _case_struct(case_id, _null_string(), _null_string()), employer_id
    )


def _case_struct(*values: Column) -> Column:
    return F.struct(
        *(value.alias(name) for name, value in zip(CASE_FIELDS, values, strict=True))
    )


def _mutation_struct(action: str, case: Column, employer_id: Column) -> Column:
    return F.struct(
        F.lit(action).alias("action"),
        case.alias("subject"),
        employer_id.alias("employer_id"),
    )


def _null_string() -> Column:
    return F.expr("string(NULL)")
