"""State processors that overwrite a row only with a strictly newer change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from casewatch.functions.states import TERMINAL_STATES
from casewatch.streaming.keepers.base import Keeper, Step, Values, is_newer
from casewatch.streaming.keepers.deadlines import DeadlineCalculator

_REPLY_COLUMNS = ("state", "changed_at", "changed_nanos", "feedback_id")


@dataclass(frozen=True)
class CaseProcessor(Keeper):
    """Applies a batch's net ``delete``, ``upsert`` and ``reply`` in order, then any due reminder.

    ``assumes`` is a precondition: an input marked ``present`` or ``absent`` is skipped unless that
    was true of the case before the batch. A case is emitted if it was upserted or ``reminded``.
    """

    deadlines: DeadlineCalculator

    def advance(
        self, row: Values | None, inputs: Sequence[Values], now: int | None
    ) -> Step:
        unmet_precondition = "absent" if row else "present"
        by_action = {
            record["action"]: record
            for record in inputs
            if record["assumes"] != unmet_precondition
        }
        upsert = by_action.get("upsert")
        reply = by_action.get("reply")
        if "delete" in by_action:
            row = None
        if upserted := upsert is not None and (row is None or is_newer(upsert, row)):
            row = self._afresh({**upsert, "created_at": (row or upsert)["created_at"]})
        if row and reply and is_newer(reply, row):
            row = self._afresh(row | {name: reply[name] for name in _REPLY_COLUMNS})
        if reminded := self.is_due(row, now):
            row = row | {
                "reminder_count": row["reminder_count"] + 1,
                "last_sent_at": now,
                "next_reminder_at": self.deadlines.after(
                    now, 0, row["case_id"], row["state"]
                ),
            }
        return row, [{**row, "reminded": reminded}] if upserted or reminded else []

    def alarm(self, row: Values) -> int | None:
        deadline = row["next_reminder_at"]
        sent_at = row["last_sent_at"]
        if deadline is None or row["state"] in TERMINAL_STATES:
            return None
        return deadline if sent_at is None else max(deadline, sent_at + 1)

    def _afresh(self, row: Values) -> Values:
        deadline_args = (
            row[name] for name in ("changed_at", "changed_nanos", "case_id", "state")
        )
        return row | {
            "needs_recompute": False,
            "reminder_count": 0,
            "last_sent_at": None,
            "next_reminder_at": self.deadlines.after(*deadline_args),
        }


class LatestRecordProcessor(Keeper):
    """Applies a net ``delete`` and ``upsert``. Emits the old row (``sign`` -1) and the new (+1)."""

    def advance(
        self, row: Values | None, inputs: Sequence[Values], now: int | None
    ) -> Step:
        by_action = {record["action"]: record for record in inputs}
        new_row = None if "delete" in by_action else row
        if "upsert" in by_action and (
            new_row is None or is_newer(by_action["upsert"], new_row)
        ):
            new_row = by_action["upsert"]
        return new_row, [
            {**image, "sign": sign}
            for sign, image in ((-1, row), (1, new_row))
            if image
        ]
