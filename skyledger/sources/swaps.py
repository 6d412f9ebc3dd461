"""Crash-safe replacement of a directory's contents.

New data is staged in the sibling directory ``<folder>.versions`` and committed by renaming it to
``next``. Two more renames archive the old version and promote the new one. If the process crashes
between these steps, readers use ``next`` and the following write completes the swap. Old versions
are kept for rollback; configure a retention policy for them.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from skyledger.sources.locations import exists, rename


@dataclass(frozen=True)
class FolderVersions:
    """Manages the staged, current and archived versions of a directory."""

    spark: SparkSession
    folder: str

    def current(self) -> str:
        """Return the path of the latest committed version."""
        return self._path("next") if self.has("next") else self.folder

    def has(self, label: str) -> bool:
        """Check whether a version with this label exists."""
        return exists(self.spark, self._path(label))

    @contextmanager
    def replacing(self, keep_as: str | None = None) -> Iterator[str]:
        """Yield a staging path that replaces the directory if the block succeeds."""
        staging_label = f"draft-{uuid.uuid4().hex}"
        yield self._path(staging_label)
        self.restore(staging_label, keep_as)

    def restore(self, label: str, keep_as: str | None = None) -> None:
        """Promote a version and archive the current one, as ``keep_as`` if that label is unused."""
        self.settle()
        rename(self.spark, self._path(label), self._path("next"))
        self.settle(keep_as)

    def settle(self, keep_as: str | None = None) -> None:
        """Complete a committed swap, if one is pending."""
        if not self.has("next"):
            return
        if keep_as is None or self.has(keep_as):
            keep_as = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        if exists(self.spark, self.folder):
            rename(self.spark, self.folder, self._path(keep_as))
        rename(self.spark, self._path("next"), self.folder)
        self.spark.catalog.refreshByPath(self.folder)

    def _path(self, label: str) -> str:
        return f"{self.folder.rstrip('/')}.versions/{label}"
