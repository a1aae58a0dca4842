"""Versioned replacement of a store's folders, preserving data written by other runs."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import SparkSession

from beatwatch.sources import files


class FolderVersions:
    """Manages one run's folder replacements. Folder names are paths relative to `root`.

    A new version is staged under `_next` and swapped in with two renames. The replaced version is
    archived under `_previous`, unless this run wrote it. A stream that overwrites a table in every
    micro-batch therefore retains a single old version: the one that existed when it started.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._own_prefix = f"_next/{uuid.uuid4().hex}-"
        self._numbers = count()
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        """Return the full path of a folder."""
        return f"{self.root}/{name}"

    def newest(self, name: str) -> str | None:
        """Return the live path, or the latest `_previous` version after an interrupted swap."""
        if files.exists(self.spark, self.path(name)):
            return self.path(name)
        return max(
            files.glob_paths(self.spark, self._history(name), "[0-9]*"), default=None
        )

    def staging(self) -> str:
        """Return a unique staging folder name for this run."""
        return f"{self._own_prefix}{next(self._numbers)}"

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path that replaces `name` if the block exits without error."""
        staging_name = self.staging()
        yield self.path(staging_name)
        self.switch(staging_name, name)

    def switch(self, staging_name: str, name: str) -> None:
        """Replace `name` with a complete staging folder, possibly left by an interrupted run."""
        live_path = self.path(name)
        archive_path = f"{self._history(name)}/{time.time_ns()}"
        written_by_this_run = name in self._written
        self._written.discard(name)
        if files.exists(self.spark, live_path):
            files.move(self.spark, live_path, archive_path)
        files.move(self.spark, self.path(staging_name), live_path)
        if staging_name.startswith(self._own_prefix):
            self._written.add(name)
        if written_by_this_run:
            files.remove_folder(self.spark, archive_path)

    def release(self, staging_name: str) -> None:
        """Clean up a staging folder if this run created it."""
        if staging_name.startswith(self._own_prefix):
            files.remove_folder(self.spark, self.path(staging_name))

    def _history(self, name: str) -> str:
        return self.path(f"_previous/{name}")
