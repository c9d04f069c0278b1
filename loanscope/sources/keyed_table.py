"""Merge-on-read upserts and deletes on plain Parquet, without rewriting unchanged rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from loanscope.functions.sql import named_columns
from loanscope.sources.versions import (
    SNAPSHOT,
    VersionedFolder,
    versions_since_last_snapshot,
)

# After this many change sets, the next write compacts them into a snapshot to keep reads cheap.
MAX_CHANGE_SETS = 16


class KeyedTable:
    """A table with one row per non-null key, stored as a snapshot plus subsequent change sets.

    The folder is listed once, so an instance sees only the initial state and its own writes.
    """

    def __init__(self, folder: VersionedFolder, key: str) -> None:
        self._folder = folder
        self._key = key
        active_versions = versions_since_last_snapshot(folder.versions())
        self._parts = [
            folder.spark.read.parquet(version.path) for version in active_versions
        ]

    def create_if_absent(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial snapshot unless the table already exists."""
        if not self._parts:
            self._parts = [self._store(rows, SNAPSHOT)]

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._after(self._parts[1:])

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys_df``."""
        return self.read().join(
            keys_df.select(self._key).distinct(), self._key, "left_semi"
        )

    def upsert(self, rows: DataFrame, delete_where: str = "false") -> None:
        """Upsert ``rows`` (one per key), deleting the keys of rows that match ``delete_where``."""
        changes_df = rows.selectExpr(
            *self._snapshot.columns, f"({delete_where}) IS TRUE AS _deleted"
        )
        if len(self._parts) > MAX_CHANGE_SETS:
            self._parts = [
                self._store(self._after([*self._parts[1:], changes_df]), SNAPSHOT)
            ]
        else:
            self._parts.append(self._store(changes_df))

    @property
    def _snapshot(self) -> DataFrame:
        if not self._parts:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        return self._parts[0]

    def _store(self, rows: DataFrame, note: str = "") -> DataFrame:
        version = self._folder.publish(rows.write.parquet, note)
        return self._folder.spark.read.schema(rows.schema).parquet(version.path)

    def _after(self, change_sets: Sequence[DataFrame]) -> DataFrame:
        """Apply change sets to the snapshot, which is not shuffled if their keys fit a broadcast."""
        if not change_sets:
            return self._snapshot
        sequenced_dfs = (
            changes_df.selectExpr(
                self._key, "struct(*) AS _row", f"{sequence_no} AS _number"
            )
            for sequence_no, changes_df in enumerate(change_sets)
        )
        changelog_df = reduce(DataFrame.unionByName, sequenced_dfs)
        latest_df = change_sets[0]
        if len(change_sets) > 1:
            deduplicated_df = changelog_df.groupBy(self._key).agg(
                *named_columns(_row="max_by(_row, _number)")
            )
            latest_df = deduplicated_df.select("_row.*")
        unchanged_df = self._snapshot.join(
            changelog_df.select(self._key), self._key, "left_anti"
        )
        return (
            latest_df.filter("NOT _deleted").drop("_deleted").unionByName(unchanged_df)
        )
