"""Versioned output folders with atomic commits.

Each write goes to a new subfolder and becomes visible once its empty commit marker exists::

    decisions/v000001-5f0c2a9e/part-*.parquet
    decisions/v000002-b71d03c4/part-*.parquet     uncommitted, so ignored
    decisions/_committed/v000001-5f0c2a9e

Nothing is overwritten, renamed or deleted, so the last committed version stays readable during and
after a failed run, including on object stores. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

# The note that marks a version as a full snapshot, in a folder that also holds change sets.
SNAPSHOT = "snapshot"

_COMMIT_MARKER_DIR = "_committed"
_COMMIT_MARKER_PATTERN = re.compile(
    r"(?P<folder>v(?P<number>\d+)-[0-9a-f]+)(?:\.(?P<note>.+))?"
)


@dataclass(frozen=True, order=True)
class Version:
    """A single write. ``note`` is a short tag that can be read without opening the data files."""

    number: int
    path: str
    note: str = ""


def versions_since_last_snapshot(versions: Sequence[Version]) -> list[Version]:
    """Return the latest ``SNAPSHOT`` and the change sets after it, which is all a reader needs."""
    snapshot_indices = [
        index for index, version in enumerate(versions) if version.note == SNAPSHOT
    ]
    return list(versions[snapshot_indices[-1] :]) if snapshot_indices else []


class VersionedFolder:
    """Manages the versions under one path, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._markers = self._hadoop_path(f"{path}/{_COMMIT_MARKER_DIR}")
        self._files = self._markers.getFileSystem(spark._jsc.hadoopConfiguration())

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        if not self._files.exists(self._markers):
            return []
        # A stream writes one marker per micro-batch, so fetch all names from the JVM in one call.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._markers)
        )
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        marker_names = re.findall(f"/{_COMMIT_MARKER_DIR}/([^/,]+)[,}}]", listing)
        return sorted(
            Version(
                int(marker["number"]),
                f"{self.path}/{marker['folder']}",
                marker["note"] or "",
            )
            for marker in map(_COMMIT_MARKER_PATTERN.fullmatch, marker_names)
            if marker
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def current(self) -> Version:
        """Return the latest committed version, which supersedes all earlier ones."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return versions[-1]

    def draft(self, number: int | None = None) -> Version:
        """Return an uncommitted version with a unique path. ``number`` defaults to the next one."""
        if number is None:
            number = max((version.number for version in self.versions()), default=0) + 1
        return Version(number, f"{self.path}/v{number:06d}-{uuid.uuid4().hex[:8]}")

    def commit(self, draft: Version, note: str = "") -> Version:
        """Make a fully written draft visible to readers."""
        folder_name = draft.path.rpartition("/")[2]
        marker_path = self._markers.suffix(
            f"/{folder_name}.{note}" if note else f"/{folder_name}"
        )
        self._files.create(marker_path, False).close()
        return replace(draft, note=note)

    def size(self, version: Version) -> int:
        """Return the size in bytes of a version or draft."""
        return self._files.getContentSummary(
            self._hadoop_path(version.path)
        ).getLength()

    def write_text(self, draft: Version, name: str, content: str) -> None:
        """Write a small text file to a draft."""
        stream = self._files.create(self._hadoop_path(f"{draft.path}/{name}"), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def read_text(self, version: Version, name: str) -> str:
        """Read a text file that was added to a version with ``write_text``."""
        stream = self._files.open(self._hadoop_path(f"{version.path}/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, write_fn: Callable[[str], object], note: str = "") -> Version:
        """Call ``write_fn`` with the path of a new draft, then commit the draft."""
        draft = self.draft()
        write_fn(draft.path)
        return self.commit(draft, note)
