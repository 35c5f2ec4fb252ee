"""Fault injection helpers that simulate job crashes."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from chatwarden.sources.folders import Folder
from chatwarden.sources.outputs import AppendTable


@contextmanager
def crash_after_writing(table_name):
    """Inject a crash right after a batch is appended to `table_name` and assert the job fails."""
    original_append = AppendTable.append

    def append_and_crash(table, load, df):
        result = original_append(table, load, df)
        if table.path.endswith(table_name):
            raise RuntimeError("simulated crash")
        return result

    with patch.object(AppendTable, "append", append_and_crash):
        with pytest.raises(Exception, match="simulated crash"):
            yield


@contextmanager
def crash_at_rename(number):
    """Inject a crash just before rename `number` (zero-based) and assert the job fails."""
    original_move_to = Folder.move_to
    rename_counter = count()

    def move_or_crash(folder, target):
        if next(rename_counter) == number:
            raise RuntimeError("simulated crash")
        original_move_to(folder, target)

    with patch.object(Folder, "move_to", move_or_crash):
        with pytest.raises(RuntimeError, match="simulated crash"):
            yield
