"""Helpers for running checkpointed streaming queries that can be stopped and resumed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanscope.functions.sql import schema_ddl
from loanscope.sources.tables import stream_files
from loanscope.sources.workspace import Workspace
from loanscope.streaming.running_table import IncrementalAggregateTable

_STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_workspace(workspace: Workspace, job_name: str) -> Workspace:
    """Return the workspace for one job's checkpoints and outputs.

    Checkpoints and outputs share batch IDs, so keep or delete them together.
    """
    return Workspace(workspace.spark, f"{workspace.path}/streams/{job_name}")


def build_append_writer(
    stream_df: DataFrame,
    workspace: Workspace,
    log_name: str,
    partition_by: Sequence[str] = (),
) -> DataStreamWriter:
    """Build a writer that appends each row to the Parquet table ``log_name`` exactly once."""
    return (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", f"{workspace.path}/{log_name}")
        .option("checkpointLocation", f"{workspace.path}/checkpoints/{log_name}")
    )


def read_log(
    workspace: Workspace, log_name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of all rows committed so far by ``build_append_writer``."""
    return workspace.spark.read.schema(schema_ddl(columns)).parquet(
        f"{workspace.path}/{log_name}"
    )


def read_log_stream(
    workspace: Workspace, log_name: str, source_df: DataFrame
) -> DataFrame:
    """Stream the rows committed by ``build_append_writer``, using the schema of ``source_df``."""
    return stream_files(
        workspace.spark, f"{workspace.path}/{log_name}", source_df.schema.toDDL()
    )


def build_upsert_writer(
    stream_df: DataFrame,
    workspace: Workspace,
    table: IncrementalAggregateTable,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Build a writer that transforms each micro-batch and upserts it into ``table`` exactly once."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Streaming state only advances if the batch is computed, even when it is already stored.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform_batch(batch_df), batch_id)

    checkpoint_path = f"{workspace.path}/checkpoints/upserts"
    return stream_df.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", checkpoint_path
    )


def run_streams(
    spark: SparkSession,
    writer_factories: Sequence[Callable[[], DataStreamWriter]],
    poll_seconds: int | None,
) -> None:
    """Process all available data and stop, or keep polling if ``poll_seconds`` is set.

    Writers are built and started in order, so one may read the log of an earlier one. The state
    store defaults to RocksDB unless the session has configured its own.
    """
    for name, value in _STATE_STORE_CONFIG.items():
        key = f"spark.sql.streaming.stateStore.{name}"
        spark.conf.set(key, spark.conf.get(key, value))
    polling_trigger = {"processingTime": f"{poll_seconds} seconds"}
    trigger = polling_trigger if poll_seconds else {"availableNow": True}
    with ExitStack() as stack:
        queries = []
        for build_writer in writer_factories:
            queries.append(build_writer().trigger(**trigger).start())
            stack.callback(queries[-1].stop)
            if not poll_seconds:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass
