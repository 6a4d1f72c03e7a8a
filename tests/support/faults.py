"""Fault injection helpers that fail a job at commit boundaries."""

from contextlib import contextmanager
from unittest import mock

from sheetfold.storage.files import Folder


class InjectedFailure(Exception):
    """Raised to simulate a job failure in tests."""


@contextmanager
def stop_at_commit(table: str = "", after: bool = False):
    """Inject a failure once a table's data is written, just before or just after the commit."""
    original_touch = Folder.touch

    def failing_touch(folder, child):
        if after or not folder.uri.endswith(table):
            original_touch(folder, child)
        if folder.uri.endswith(table):
            raise InjectedFailure

    with mock.patch.object(Folder, "touch", failing_touch):
        yield
