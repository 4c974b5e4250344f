"""Plain Python reference implementation of the service rules, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from datetime import datetime, time, timedelta
from functools import cache

import pyarrow.parquet as pq

TERMINAL_STATES = {
    "AVSLUTTET",
    "TIL_INFOTRYGD",
    "SELVSTENDIG_AVSLUTTET",
    "SELVSTENDIG_TIL_INFOTRYGD",
}
PAYMENT_TYPES = {"UTBETALING", "ANNULLERING", "ETTERUTBETALING", "REVURDERING"}
NIGHT_POLICY = ("night", 0, 0)
HOUR = timedelta(hours=1)


def parse_time(text):
    """Return the datetime (microsecond precision) and its nanosecond-of-second, or None."""
    match = re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.(\d{1,9}))?)?", str(text), re.ASCII
    )
    try:
        return match and (
            datetime.fromisoformat(text),
            int((match[1] or "").ljust(9, "0")),
        )
    except ValueError:
        return None


def is_uuid(text):
    return len(str(text)) <= 36 and re.fullmatch(
        r"[0-9a-fA-F]+(-[0-9a-fA-F]+){4}", str(text)
    )


def anything(_):
    return True


_CASE_SCHEMA = {"id": anything, "tilstand": anything, "oppdatert": parse_time}
_EMPLOYER_SCHEMA = {
    "organisasjonsnummer": anything,
    "vedtaksperioder": _CASE_SCHEMA,
    "forkastedeVedtaksperioder": _CASE_SCHEMA,
    "utbetalinger": {
        "id": anything,
        "type": anything,
        "status": anything,
        "oppdatert": parse_time,
    },
}
_CHANGE_STRING_FIELDS = (
    "vedtaksperiodeId",
    "fødselsnummer",
    "organisasjonsnummer",
    "gjeldendeTilstand",
)
_EVENT_SCHEMAS = {
    "vedtaksperiode_endret": (
        "change",
        {**dict.fromkeys(_CHANGE_STRING_FIELDS, anything), "@opprettet": parse_time},
    ),
    "vedtaksperiode_forkastet": ("discard", {"vedtaksperiodeId": anything}),
    "person_avstemt": (
        "snapshot",
        {
            "fødselsnummer": anything,
            "@opprettet": parse_time,
            "@id": is_uuid,
            "arbeidsgivere": _EMPLOYER_SCHEMA,
        },
    ),
}


@cache
def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@cache
def policies(folder, name="state_policies"):
    return {
        key: tuple(rule) for key, *rule in (row.values() for row in table(folder, name))
    }


def parse_message(text):
    """Return a message's kind, parsed JSON object and ``(path, problem)`` validation errors."""
    try:
        message = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        message = None
    if not isinstance(message, dict):
        return "unreadable", None, []
    kind, schema = _EVENT_SCHEMAS.get(str(message.get("@event_name")), ("other", {}))
    return kind, message, list(_validate_fields(message, schema, ""))


def _validate_fields(node, schema, prefix):
    for name, spec in schema.items():
        value = node.get(name) if isinstance(node, dict) else None
        if value is None:
            yield prefix + name, "missing"
        elif not (isinstance(value, list) if isinstance(spec, dict) else spec(value)):
            yield prefix + name, "malformed"
        elif isinstance(spec, dict):
            for index, element in enumerate(value):
                yield from _validate_fields(element, spec, f"{prefix}{name}[{index}].")


def to_json_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def mutations(log, kinds=("change", "discard", "snapshot")):
    """Return the upserts and deletes from valid messages, in log order."""
    result = []
    for row in sorted(log, key=lambda row: row["seq"]):
        kind, message, problems = parse_message(row["msg_value"])
        if kind in kinds and not problems:
            for position, mutation in enumerate(_extract_mutations(kind, message)):
                metadata = {
                    "seq": row["seq"],
                    "position": position,
                    "kind": kind,
                    "arrived_at": row["arrived_at"],
                }
                result.append(
                    {
                        **metadata,
                        "person_id": to_json_text(message.get("fødselsnummer")),
                        **mutation,
                    }
                )
    return result


def _extract_mutations(kind, message):
    if kind == "discard":
        yield _make_mutation(message["vedtaksperiodeId"])
    elif kind == "change":
        fields = (
            "vedtaksperiodeId",
            "organisasjonsnummer",
            "gjeldendeTilstand",
            "@opprettet",
        )
        yield _make_mutation(*(message[field] for field in fields), message)
    else:
        for employer in message["arbeidsgivere"]:
            employer_id = employer["organisasjonsnummer"]
            for case in employer["vedtaksperioder"]:
                yield _make_mutation(
                    case["id"], employer_id, case["tilstand"], case["oppdatert"], case
                )
            for case in employer["forkastedeVedtaksperioder"]:
                yield _make_mutation(case["id"], employer_id)


def _make_mutation(case_id, employer_id=None, state=None, timestamp=None, payload=None):
    changed_at, changed_nanos = parse_time(timestamp) or (None, None)
    return {
        "action": "upsert" if timestamp else "delete",
        "case_id": to_json_text(case_id),
        "employer_id": to_json_text(employer_id),
        "state": to_json_text(state),
        "changed_at": changed_at,
        "changed_nanos": changed_nanos,
        "payload": payload,
    }


def is_newer(row, other):
    return (row["changed_at"], row["changed_nanos"]) > (
        other["changed_at"],
        other["changed_nanos"],
    )


def replay(stored_rows, mutation_log, key="case_id"):
    """Apply mutations and return rows by key. Upserts reset the reminder count and deadline."""
    rows = {row[key]: {**row, "seq": None, "is_new": False} for row in stored_rows}
    for mutation in mutation_log:
        row = rows.get(mutation[key])
        if mutation.get("action") == "delete":
            rows.pop(mutation[key], None)
        elif row is None or is_newer(mutation, row):
            reset_fields = {
                "is_new": True,
                "reminder_count": 0,
                "needs_recompute": False,
                "next_reminder_at": None,
            }
            rows[mutation[key]] = {
                "created_at": mutation.get("arrived_at"),
                **(row or {}),
                **mutation,
                **reset_fields,
            }
    return rows


def is_business_hours(base, nanos=0):
    return base.weekday() < 5 and (time(6), 0) <= (base.time(), nanos) <= (
        time(20, 59, 59),
        0,
    )


def night_deadline(base, drawn_hour):
    start = base + 12 * HOUR
    distance = abs(start.hour - drawn_hour)
    return start + (distance if drawn_hour >= 18 else 24 - distance) * HOUR


def allowed_deadlines(rule, base, nanos=0):
    """Return all deadlines a ``(policy, min_hours, max_hours)`` rule allows from a base time."""
    policy, min_hours, max_hours = rule or (None, 0, 0)
    if policy in (None, "never"):
        return {policy and datetime(9999, 1, 1)}
    if policy == "fixed" or policy == "business" and is_business_hours(base, nanos):
        return {base + HOUR}
    if policy == "business":
        mornings = (
            datetime.combine(base.date() + timedelta(days), time(6))
            for days in range(5)
        )
        next_opening = next(
            morning
            for morning in mornings
            if morning > base and is_business_hours(morning)
        )
        hours = [next_opening, next_opening + HOUR]
    elif policy == "spread":
        hours = [base + offset * HOUR for offset in range(min_hours, max_hours + 1)]
    else:
        hours = [night_deadline(base, hour) for hour in range(24) if not 6 <= hour < 18]
    return {hour.replace(minute=minute) for hour in hours for minute in range(60)}
