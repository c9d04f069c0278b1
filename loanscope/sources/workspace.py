"""The output directory for all jobs: tables, reports, models and streaming state."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanscope.functions.sql import identifier
from loanscope.reporting import log
from loanscope.runtime import get_shared_dir
from loanscope.sources.keyed_table import KeyedTable
from loanscope.sources.versions import Version, VersionedFolder

# Stored with every table, as partition folders carry no column types and an empty table has none.
_SCHEMA_FILE = "_schema.json"


class Workspace:
    """Named outputs under ``out_dir``. Runs that share the folder build on each other's results.

    If ``out_dir`` is omitted, the run uses a new unique folder in the cluster's shared storage.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.path = str(
            out_dir or f"{get_shared_dir(spark)}/loanscope-{uuid.uuid4().hex}"
        )

    def folder(self, name: str) -> VersionedFolder:
        """Return the versioned folder of the named output."""
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def keyed_table(self, name: str) -> KeyedTable:
        """Return a loan table that supports upserts, keyed by ``application_id``."""
        return KeyedTable(self.folder(name), "application_id")

    def write_table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a new version of a Parquet table, and read it back to avoid recomputation."""
        folder = self.folder(name)
        draft = folder.draft()
        rows.write.partitionBy(*partition_by).parquet(draft.path)
        folder.write_text(draft, _SCHEMA_FILE, rows.schema.json())
        folder.commit(draft)
        log.info("wrote %s", draft.path)
        return self._read(draft, rows.schema)

    def write_report(self, name: str, report_df: DataFrame, order_by: str) -> None:
        """Publish a new version of a small, fixed-size report as one sorted CSV with a header."""
        single_partition_df = report_df.repartition(1).sortWithinPartitions(order_by)
        version = self.folder(name).publish(
            single_partition_df.write.option("header", True).csv
        )
        log.info("wrote %s", version.path)

    def read_table(self, name: str) -> DataFrame:
        """Read the current version of a Parquet table."""
        folder = self.folder(name)
        version = folder.current()
        schema = StructType.fromJson(
            json.loads(folder.read_text(version, _SCHEMA_FILE))
        )
        return self._read(version, schema)

    def read_report(self, name: str) -> DataFrame:
        """Read the current version of a CSV report."""
        return self.spark.read.csv(
            self.folder(name).current().path, header=True, inferSchema=True
        )

    def _read(self, version: Version, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(version.path)
        return df.select(*map(identifier, schema.names))
