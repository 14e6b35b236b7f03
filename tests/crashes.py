"""Fault injection helpers that simulate a job crash at a given commit."""

import itertools
from unittest import mock

from pithead.sinks.keyed_table import KeyedTable


class Crash(Exception):
    pass


def crash_at_commit(commit_number, after_publishing=False):
    """Return a patch that makes the given commit (1-based, counted across all tables) raise `Crash`."""
    original_commit = KeyedTable.commit
    counter = itertools.count(1)

    def failing_commit(*args):
        should_crash = next(counter) == commit_number
        if after_publishing or not should_crash:
            original_commit(*args)
        if should_crash:
            raise Crash

    return mock.patch.object(KeyedTable, "commit", failing_commit)
