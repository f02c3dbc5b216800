"""Fault injection helpers for testing job recovery."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from doorstep.sources.versioned import Version, VersionedTable


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopping_before_commits(
    only: Callable[[Version], bool] = lambda version: True,
) -> Iterator[set[str]]:
    """Fail each table's first commit matching `only`, after its data is written. Yields the table paths that have failed so far."""
    original_commit = VersionedTable._commit
    failed_paths = set()

    def fail_first_commit(table: VersionedTable, version: Version) -> Version:
        if table.path not in failed_paths and only(version):
            failed_paths.add(table.path)
            raise SimulatedCrash(table.path)
        return original_commit(table, version)

    with mock.patch.object(VersionedTable, "_commit", fail_first_commit):
        yield failed_paths


def corrupt_preserving_metadata(file: Path) -> None:
    """Zero out a test file but preserve its size and modification time, so the corruption is only detectable on read."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
