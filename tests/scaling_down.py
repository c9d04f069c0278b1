"""Context managers that force small test datasets through the large-table code paths."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from loanscope.models import boosting, fitting, forest
from loanscope.operators import ordering

_COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"
_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def in_tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Shrink slices and disable AQE coalescing so that small inputs span many partitions."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "SLICE_ROWS", 4)
        spark.conf.set(_COALESCE_PARTITIONS_CONF, "false")
        try:
            yield
        finally:
            spark.conf.unset(_COALESCE_PARTITIONS_CONF)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force binned training over many blocks and tasks, with Spark ML's tree learners disabled."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fitting, "LEAST_BINNED_ROWS", 1)
        patch.setattr(forest, "_BLOCK_ROWS", 400)
        patch.delattr(fitting, "RandomForestRegressor")
        patch.setattr(boosting, "_BLOCK_ROWS", 400)
        patch.delattr(fitting, "GBTClassifier")
        spark.conf.set(_ARROW_BATCH_SIZE_CONF, 200)
        try:
            yield
        finally:
            spark.conf.unset(_ARROW_BATCH_SIZE_CONF)
