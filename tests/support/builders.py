"""Builders for test messages and rows. All IDs and text values are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

from casewatch.schemas import MESSAGE_LOG
from casewatch.sources.tables import create_local_table

FIXED_STATE = "AVVENTER_HISTORIKK"
SPREAD_STATE = "AVVENTER_INNTEKTSMELDING"
BUSINESS_STATE = "TIL_UTBETALING"
TERMINAL_STATE = "AVSLUTTET"
PERSON_ID = "00000000007"
MESSAGE_ID = "00000000-0000-4000-8000-000000000001"
MONDAY = datetime(2024, 1, 1)


def change(
    case_id="c",
    state=FIXED_STATE,
    time="2024-01-01T10:00",
    person=PERSON_ID,
    employer="900",
):
    return {
        "@event_name": "vedtaksperiode_endret",
        "@opprettet": time,
        "fødselsnummer": person,
        "organisasjonsnummer": employer,
        "vedtaksperiodeId": case_id,
        "gjeldendeTilstand": state,
    }


def discard(case_id="c"):
    return {"@event_name": "vedtaksperiode_forkastet", "vedtaksperiodeId": case_id}


def listed_case(case_id="c", state=FIXED_STATE, time="2024-01-01T10:00"):
    return {"id": case_id, "tilstand": state, "oppdatert": time}


def listed_payment(payment_id=MESSAGE_ID, status="PENDING", time="2024-01-01T10:00"):
    return {"id": payment_id, "type": "UTBETALING", "status": status, "oppdatert": time}


def employer(active=(), discarded=(), payments=(), employer_id="900"):
    return {
        "organisasjonsnummer": employer_id,
        "vedtaksperioder": list(active),
        "forkastedeVedtaksperioder": list(discarded),
        "utbetalinger": list(payments),
    }


def snapshot(*employers, person=PERSON_ID, time="2024-01-31T00:00"):
    return {
        "@event_name": "person_avstemt",
        "@id": MESSAGE_ID,
        "@opprettet": time,
        "fødselsnummer": person,
        "arbeidsgivere": list(employers),
    }


def serialize_message(message):
    return (
        json.dumps(message, ensure_ascii=False)
        if isinstance(message, dict)
        else message
    )


def log_rows(messages, first_seq=0, arrived_at=MONDAY):
    """Build message log rows in the given order. ``arrived_at`` is interpreted as UTC."""
    return [
        {
            "seq": first_seq + n,
            "msg_key": None,
            "msg_value": serialize_message(message),
            "arrived_at": arrived_at.replace(tzinfo=UTC),
        }
        for n, message in enumerate(messages)
    ]


def make_df(spark, table, rows):
    values = [[row.get(name) for name in table.columns] for row in rows]
    return create_local_table(spark, values, table.ddl)


def make_log_df(spark, *messages, **options):
    return make_df(spark, MESSAGE_LOG, log_rows(messages, **options))


def stored_case(case_id="c", **overrides):
    return {
        "case_id": case_id,
        "person_id": PERSON_ID,
        "employer_id": "900",
        "state": FIXED_STATE,
        "needs_recompute": False,
        "created_at": datetime(2023, 12, 1, tzinfo=UTC),
        "changed_at": MONDAY + timedelta(hours=9),
        "changed_nanos": 0,
        "next_reminder_at": MONDAY + timedelta(hours=10),
        "reminder_count": 0,
        "payload": "{}",
        **overrides,
    }


def stored_payment(payment_id=MESSAGE_ID, **overrides):
    return {
        "payment_id": payment_id,
        "person_id": PERSON_ID,
        "employer_id": "900",
        "payment_type": "UTBETALING",
        "status": "APPROVED",
        "changed_at": MONDAY + timedelta(hours=9),
        "changed_nanos": 0,
        "next_reminder_at": MONDAY + timedelta(hours=10),
        "reminder_count": 0,
        "payload": "{}",
        "created_at": MONDAY,
        **overrides,
    }


def seed_table(site, table, rows):
    with site.store.transaction() as txn:
        txn.write(table, make_df(site.store.spark, table, rows))
