"""Fault injection that crashes a job at every step that modifies storage."""

import re
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from millrace.storage import files
from tests.support.frames import list_parquet_files

_DYNAMIC_PATH_PATTERN = re.compile(r"[0-9a-f]{16,}|(part-|period=|event_day=).*")


class SimulatedStop(Exception):
    pass


class FaultInjector:
    """Injects one failure per step: during a Parquet write, and before and after a rename or marker write."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self._passed: dict[str, set[str]] = {}
        original_write = DataFrameWriter.parquet
        original_rename = files._rename

        def write_with_fault(writer, path, *args, **options):
            if not self._is_due("writing", path):
                return original_write(writer, path, *args, **options)
            existing_files = set(list_parquet_files(path))
            original_write(writer, path, *args, **options)
            for last_new_file in sorted(set(list_parquet_files(path)) - existing_files)[
                -1:
            ]:
                last_new_file.unlink()
            raise SimulatedStop(path)

        def rename_with_fault(filesystem, source, target):
            if self._is_due("before", target.toString()):
                raise SimulatedStop(target.toString())
            original_rename(filesystem, source, target)
            if self._is_due("after", target.toString()):
                raise SimulatedStop(target.toString())

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_fault)
        monkeypatch.setattr(files, "_rename", rename_with_fault)

    def rerun_until_done(
        self, root: str, job: Callable, on_crash: Callable = lambda: None
    ):
        """Retry ``job`` until it succeeds, crashing it the first time it reaches each storage step under ``root``."""
        crashed_steps = self._passed[root] = set()
        try:
            while True:
                try:
                    result = job()
                    assert (
                        crashed_steps
                    ), "the job wrote nothing under the watched folder"
                    return result
                except (SimulatedStop, StreamingQueryException) as error:
                    if SimulatedStop.__name__ not in f"{type(error)} {error}":
                        raise
                # Simulate a restart: a new process would not know which directories the previous one created.
                files._owned_folders.difference_update(
                    [uri for uri in list(files._owned_folders) if root in uri]
                )
                on_crash()
        finally:
            del self._passed[root]

    def _is_due(self, phase: str, path: str) -> bool:
        step = f"{phase} {_DYNAMIC_PATH_PATTERN.sub('', path)}"
        for root, crashed_steps in list(self._passed.items()):
            if root in path and step not in crashed_steps:
                crashed_steps.add(step)
                return True
        return False
