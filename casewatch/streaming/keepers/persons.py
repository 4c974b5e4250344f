"""State processors that emit reminders for inactive persons."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

from casewatch.streaming.keepers.base import Keeper, Step, Values


@dataclass(frozen=True)
class PersonProcessor(Keeper):
    """Sets a deadline ``idle`` after the latest activity, then emits and clears it when due."""

    idle: int

    def advance(
        self, row: Values | None, inputs: Sequence[Values], now: int | None
    ) -> Step:
        for activity in inputs:
            if row is None or activity["last_activity_at"] > row["last_activity_at"]:
                row = {
                    **activity,
                    "next_reminder_at": activity["last_activity_at"] + self.idle,
                }
        if self.is_due(row, now):
            return {**row, "next_reminder_at": None}, [
                {**row, "due_at": row["next_reminder_at"]}
            ]
        return row, []

    def alarm(self, row: Values) -> int | None:
        return row["next_reminder_at"]


@dataclass(frozen=True)
class ActivitySessionProcessor(Keeper):
    """Merges activity sessions (``spells``) at most ``idle`` apart and emits the expired ones.

    Sessions may arrive out of order. A merged session keeps its latest reminder time, so only
    activity after that time triggers another reminder.
    """

    idle: int

    def advance(
        self, row: Values | None, inputs: Sequence[Values], now: int | None
    ) -> Step:
        rows = [*filter(None, [row, *inputs])]
        sessions = []
        expired = []
        fragments = (
            fragment for record in rows for fragment in json.loads(record["spells"])
        )
        for fragment in sorted(fragments, key=itemgetter("first_micros")):
            if (
                sessions
                and fragment["first_micros"] <= sessions[-1]["last_micros"] + self.idle
            ):
                _merge_session(sessions[-1], fragment)
            else:
                sessions.append(fragment)
        for session in filter(_is_reminder_pending, sessions):
            if session["last_micros"] + self.idle < now:
                session["reminded_micros"] = now
                expired.append({"person_id": rows[0]["person_id"], **session})
        return {**rows[0], "spells": json.dumps(sessions)}, expired

    def alarm(self, row: Values) -> int | None:
        pending = filter(_is_reminder_pending, json.loads(row["spells"]))
        return min(
            (session["last_micros"] + self.idle + 1 for session in pending),
            default=None,
        )


def _merge_session(spell: Values, fragment: Values) -> None:
    spell["changes"] += fragment["changes"]
    for name in fragment.keys() & {"last_micros", "reminded_micros"}:
        spell[name] = max(fragment[name], spell.get(name, fragment[name]))


def _is_reminder_pending(spell: Values) -> bool:
    return (
        "reminded_micros" not in spell
        or spell["reminded_micros"] < spell["last_micros"]
    )
