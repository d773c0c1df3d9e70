"""Fault injection for interrupting a job at a chosen commit."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from logmill.storage.filesystem import FileSystem


@contextmanager
def stopped_at_commit(table="", after=0):
    """Allow ``after`` commits to ``table``, fail the next one, and assert that the block is interrupted.

    The failed commit's rows are left written but uncommitted.
    """
    original_publish = FileSystem.publish_text
    commit_counter = count()

    def publish_or_raise(fs, name, text):
        if fs.qualified.endswith(table) and next(commit_counter) == after:
            raise InterruptedError("stopped by the test")
        original_publish(fs, name, text)

    with patch.object(FileSystem, "publish_text", publish_or_raise), pytest.raises(
        InterruptedError
    ):
        yield
