"""The job that maintains the payment table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewatch.operators.bitmaps import build_bitmaps
from casewatch.operators.deadlines import Rules
from casewatch.operators.payments import upsert_payments, split_valid_changes
from casewatch.plans.positions import consume_unread
from casewatch.schemas import PAYMENT_CHANGES, PAYMENTS
from casewatch.sources.locations import Locations
from casewatch.sources.payloads import get_new_origins, build_origin


def merge_payment_changes(
    site: Locations, changes: DataFrame, rules: Rules
) -> DataFrame:
    """Upsert unread status changes into the table and quarantine the invalid ones.

    Payloads are excluded from the merge. Those of the applied changes are copied directly from the
    feed to the store.
    """
    with site.store.transaction() as txn:
        valid_changes, invalid_changes = split_valid_changes(
            consume_unread(txn, "last change id", changes, "change_id")
        )
        txn.publish(site.rejected(PAYMENT_CHANGES), invalid_changes)
        version = txn.manifest.version
        valid_changes = valid_changes.withColumn(
            "origin", build_origin(version, "'status'", "NULL", "change_id", "0")
        )
        merged = upsert_payments(
            txn.read(PAYMENTS.schedule), valid_changes.drop("payload"), rules
        )
        written = txn.write(PAYMENTS.schedule, merged)
        applied_ids = get_new_origins(written, version).selectExpr(
            "number AS change_id"
        )
        for bitmap in build_bitmaps(applied_ids, "change_id"):
            txn.add_payloads(PAYMENTS, bitmap.keep(valid_changes))
    return txn.with_payloads(PAYMENTS, written)
