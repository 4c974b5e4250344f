"""Fault injection helpers that simulate a crash just before or after a commit."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from casewatch.sources.files import HadoopFiles

BEFORE_COMMIT = "before commit"
AFTER_COMMIT = "after commit"
parametrize_crash_points = pytest.mark.parametrize(
    "moment", [BEFORE_COMMIT, AFTER_COMMIT]
)


@contextmanager
def crash(site, moment, nth=1):
    """Inject a failure at the ``nth`` commit to the site's store and assert that the block raises it."""
    original_rename = HadoopFiles.rename
    commit_counter = count(1)

    def failing_rename(files, source, target):
        should_crash = (
            target.startswith(f"{site.store.root}/versions/")
            and next(commit_counter) == nth
        )
        if not should_crash or moment == AFTER_COMMIT:
            original_rename(files, source, target)
        if should_crash:
            raise OSError("simulated crash")

    with patch.object(HadoopFiles, "rename", failing_rename), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
