"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loanscope.runtime import materialize, get_shared_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Checkpoint a result that is returned to the caller and so must outlive a ``ScratchDir``."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


class ScratchDir:
    """A temporary directory of Parquet tables that is deleted when the ``with`` block exits.

    Unlike checkpoints, these tables are compressed, support column pruning, and have accurate size
    statistics, so Spark can safely decide whether to broadcast them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = f"{get_shared_dir(spark)}/loanscope-scratch-{uuid.uuid4().hex}"
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._path}/{next(self._numbers)}"
        with releasing_shuffles(self._spark):
            # Most columns are hashes, which do not benefit from dictionary encoding.
            df.write.option("parquet.enable.dictionary", False).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
