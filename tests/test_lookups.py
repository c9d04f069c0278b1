"""Test that joins to lookup tables too large to broadcast stay correct and avoid data skew."""

import pytest
from pyspark.sql import functions as F

from loanscope import jobs
from loanscope.operators import lookups
from tests.comparing import assert_matches_sql


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 10)


@pytest.mark.parametrize("job", ["fitted_one_hot"])
def test_jobs_fall_back_to_shuffle_join(spark, awkward_dir, capsys, job):
    result = getattr(jobs, job)(spark, awkward_dir)
    result.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_matches_sql(result, job, awkward_dir)


@pytest.mark.usefixtures("tiny_slices")
def test_lookup_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(8000).selectExpr("id", "0L AS key")
    lookup_df = spark.range(3).selectExpr("id AS key", "1 AS found")
    joined = lookups.join_lookup_table(
        skewed_df, lookup_df, "key", row_id="id", size=11
    )
    per_task = (
        joined.withColumn("task", F.spark_partition_id()).groupBy("task").sum("found")
    )
    match_counts = [count for _, count in per_task.collect()]
    assert sum(match_counts) == 8000 and max(match_counts) < 1500


def test_blocked_join_distributes_hot_key_pairs_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BLOCK_ROWS", 10)
    left, right = (
        spark.range(200).selectExpr("IF(id < 150, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs = lookups.blocked_inner_join(left, right, "key")
    assert sorted(pairs.collect()) == sorted(left.join(right, "key").collect())
    per_task = (
        pairs.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in per_task) < 150**2 / 4
