"""End-to-end CLI tests on a fresh installation."""

import json

import pytest

from casewatch.cli import main
from casewatch.operators import reminders
from casewatch.plans.maintenance import restore_tables
from casewatch.sources.locations import Locations
from tests.support import builders as b
from tests.support.results import read_published_messages


def test_serve_publishes_reminders_from_json_lines_directory(spark, tmp_path):
    (tmp_path / "log").mkdir()
    record = {
        "seq": 1,
        "msg_value": b.serialize_message(b.change()),
        "arrived_at": "2024-01-02T00:00:00Z",
    }
    (tmp_path / "log" / "first.json").write_text(json.dumps(record))
    log_args = f"--log {tmp_path}/log --log-format json"
    main(f"serve --site {tmp_path} {log_args} --checkpoint {tmp_path}/progress".split())
    assert (
        len(
            read_published_messages(
                Locations.under(spark, str(tmp_path)), reminders.CASE_REMINDER
            )
        )
        == 1
    )
