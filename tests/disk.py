"""Helpers for inspecting output files and injecting write failures."""

from __future__ import annotations

import itertools
from collections import OrderedDict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tidegate.storage import scratch
from tidegate.storage.files import FileSystem, is_visible
from tidegate.storage.partitions import read_partitions


class InjectedFailure(RuntimeError):
    """Raised to simulate a failure in tests."""


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def data_files(directory: str) -> dict[str, int]:
    """Map relative path to size for each file under a directory that is visible to readers."""
    root = to_local_path(directory)
    relative_paths = (
        path.relative_to(root) for path in root.rglob("*") if path.is_file()
    )
    visible_paths = (
        path for path in relative_paths if all(map(is_visible, path.parts))
    )
    return {str(path): (root / path).stat().st_size for path in visible_paths}


def simulate_process_restart(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reset scratch state so that existing files appear to belong to a previous process."""
    monkeypatch.setattr(scratch, "_OWN_FILE_PREFIX", f"part-{scratch.unique_id()}")
    monkeypatch.setattr(scratch, "_CREATED_PATHS", OrderedDict())


def crash_at_every_step(operation: Callable[[], object]) -> int:
    """Retry an operation until it succeeds, injecting failures at successive renames and markers.

    Returns the number of crashes.
    """
    for n_crashes in range(25):
        # Each retry reruns the commit policies in full, so later attempts get higher call limits.
        call_limits = {
            "_rename": max(min(n_crashes, 1), n_crashes - 11),
            "touch": n_crashes // 2,
        }
        with pytest.MonkeyPatch.context() as patch:
            for name, max_calls in call_limits.items():
                patch.setattr(
                    FileSystem, name, _fail_after(max_calls, getattr(FileSystem, name))
                )
            try:
                operation()
            except InjectedFailure:
                continue
        return n_crashes
    raise AssertionError("the attempts make no progress")


@contextmanager
def after_every_step(take_snapshot: Callable[[], object]) -> Iterator[list]:
    """Record the result of `take_snapshot` after each rename and delete within the context."""
    snapshots = []

    def with_snapshot(func: Callable) -> Callable:
        def wrapper(*args):
            result = func(*args)
            snapshots.append(take_snapshot())
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "_rename", with_snapshot(FileSystem._rename))
        patch.setattr(
            scratch.ScratchSpace, "_delete", with_snapshot(scratch.ScratchSpace._delete)
        )
        # Run sinks sequentially so that none modifies files during another sink's snapshot.
        patch.setattr(
            "tidegate.streaming.flow.run_together", lambda _, *fns: [fn() for fn in fns]
        )
        yield snapshots


@contextmanager
def reads_of(table_path: str) -> Iterator[set[str]]:
    """Record which partitions and files of a table are read within the context."""
    paths: set[str] = set()

    def recording_read(spark, root, schema, partitions, *args, **kwargs):
        paths.update(partitions if root == table_path else ())
        return read_partitions(spark, root, schema, partitions, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tidegate.storage.table.read_partitions", recording_read)
        yield paths


def _fail_after(max_calls: int, func: Callable) -> Callable:
    call_counter = itertools.count()

    def wrapper(*args):
        if next(call_counter) >= max_calls:
            raise InjectedFailure
        return func(*args)

    return wrapper
