"""Merge-on-read aggregate tables whose upsert cost scales with the size of the micro-batch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanscope.functions.sql import schema_ddl, named_columns
from loanscope.sources.versions import (
    SNAPSHOT,
    VersionedFolder,
    versions_since_last_snapshot,
)

# Compact into a new snapshot once there are this many change sets and their total size reaches this
# fraction of the current snapshot's. Larger tables are therefore rewritten less often.
MIN_CHANGE_SETS = 16
COMPACTION_RATIO = 0.5


class IncrementalAggregateTable:
    """A table with one row per key. ``merges`` maps each non-key column to ``sum`` or ``max``.

    An upsert writes only the batch's own aggregated rows, without looking up existing ones. These
    change sets are merged with the latest snapshot on read. The merge is order-independent, so
    late-arriving rows need no special handling.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        columns: Mapping[str, str],
        merges: Mapping[str, str],
    ) -> None:
        self._folder = folder
        self._columns = columns
        self._merges = merges
        self._live = versions_since_last_snapshot(folder.versions())

    def read(self) -> DataFrame:
        """Return the current rows, merging any change sets with the snapshot."""
        return self._merged(self._stored()) if len(self._live) > 1 else self._stored()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been upserted."""
        return bool(self._live) and self._live[-1].number >= batch_id

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch idempotently, skipping it if it is already committed."""
        if self.has_batch(batch_id):
            return
        draft = self._folder.draft(batch_id)
        changes = rows.select(*self._columns)
        if self._is_snapshot_due():
            self._merged(changes.union(self._stored())).write.parquet(draft.path)
            self._live = [self._folder.commit(draft, SNAPSHOT)]
        else:
            self._merged(changes).write.parquet(draft.path)
            self._live.append(
                self._folder.commit(draft, note=str(self._folder.size(draft)))
            )

    def _is_snapshot_due(self) -> bool:
        if not self._live:
            return True
        snapshot, *change_sets = self._live
        if len(change_sets) < MIN_CHANGE_SETS:
            return False
        changed_bytes = sum(int(version.note) for version in change_sets)
        return changed_bytes >= COMPACTION_RATIO * self._folder.size(snapshot)

    def _stored(self) -> DataFrame:
        reader = self._folder.spark.read.schema(schema_ddl(self._columns))
        return reader.parquet(*(version.path for version in self._live))

    def _merged(self, rows: DataFrame) -> DataFrame:
        key_columns = [name for name in self._columns if name not in self._merges]
        agg_exprs = {
            name: f"{agg_func}({name})" for name, agg_func in self._merges.items()
        }
        return (
            rows.groupBy(*key_columns)
            .agg(*named_columns(**agg_exprs))
            .select(*self._columns)
        )
