"""Test that streaming jobs match batch results regardless of arrival order or crash point."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta

import pytest

from loanscope import jobs
from loanscope.functions.attributes import IS_VALID_LOAN
from loanscope.operators import lookups
from loanscope.runtime import create_small_df
from loanscope.sources import tables
from loanscope.sources.workspace import Workspace
from loanscope.streaming import running_table
from loanscope.streaming.decisions import decision_log
from loanscope.streaming.intake import file_tallies, read_ingested_loans
from loanscope.streaming.running_table import IncrementalAggregateTable
from tests.builders import (
    BASE_TIMESTAMP,
    make_csv_line,
    make_csv_text,
    append_records,
    make_loan,
    read_records,
    make_outcome,
    make_submission,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import (
    simulate_crash_after_sink_commit,
    simulate_crash_before_sink_commit,
    crash_after_commit,
    crash_before_commit,
)

STREAM_SOURCE_TABLES = (
    "applications",
    "loan_outcomes",
    "holdout_scores",
    "loan_csv_lines",
)


@pytest.mark.parametrize(
    ("job", "log", "table"),
    [
        ("applicant_stream_scoring", "submissions", None),
        ("stream_decision_upsert", None, "decisions"),
        ("stream_outcome_matching", "events", "matches"),
        ("stream_csv_intake", "lines", "files"),
        ("stream_daily_approvals", None, "days"),
        ("stream_threshold_monitor", None, "weeks"),
        ("stream_feature_shift", None, "months"),
    ],
)
def test_handles_out_of_order_data_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, job, log, table
):
    monkeypatch.setattr(tables, "MAX_BYTES_PER_BATCH", 1)
    monkeypatch.setattr(running_table, "MIN_CHANGE_SETS", 1)
    records = {name: read_records(awkward_dir, name) for name in tables.TABLE_SCHEMAS}
    for source in STREAM_SOURCE_TABLES:
        random.Random(7).shuffle(records[source])
    initial_records = {source: records[source][0::3] for source in STREAM_SOURCE_TABLES}
    data_dir = write_tables(tmp_path / "data", **records | initial_records)
    out_dir = tmp_path / "out"
    run_job = getattr(jobs, job)

    assert_matches_sql(run_job(spark, data_dir, out_dir), job, data_dir)
    if log:
        simulate_crash_after_sink_commit(out_dir, log)
    for source in STREAM_SOURCE_TABLES:
        append_records(data_dir, source, records[source][1::3])
        append_records(data_dir, source, records[source][2::3])
    if table:
        with crash_before_commit(table):
            run_job(spark, data_dir, out_dir)
        with crash_after_commit(table):
            run_job(spark, data_dir, out_dir)
    else:
        run_job(spark, data_dir, out_dir)
        simulate_crash_before_sink_commit(out_dir, log)
    assert_matches_sql(run_job(spark, data_dir, out_dir), job, awkward_dir)


def test_handles_late_and_duplicate_rows_without_reading_log(
    spark, tmp_path, monkeypatch
):
    def make_daily_submissions(day):
        return [
            make_submission(
                10 * day + n,
                submitted_at=BASE_TIMESTAMP + timedelta(days=day - 20 * (n == 0)),
            )
            for n in range(10)
        ]

    monkeypatch.setattr(tables, "MAX_BYTES_PER_BATCH", 1)
    data_dir = write_tables(tmp_path / "data", applications=make_daily_submissions(0))
    jobs.applicant_stream_scoring(spark, data_dir, tmp_path)
    log_backup = {
        path: path.read_bytes() for path in tmp_path.glob("streams/**/*.parquet")
    }
    for path in log_backup:
        path.write_text("unreadable on purpose while the stream runs")
    for day in range(1, 13):
        append_records(
            data_dir,
            "applications",
            make_daily_submissions(day)
            + make_daily_submissions(day - 1)[:3]
            + make_daily_submissions(0),
        )
    result = jobs.applicant_stream_scoring(spark, data_dir, tmp_path)
    for path, content in log_backup.items():
        path.write_bytes(content)
    assert log_backup and sorted(row.submission_id for row in result.collect()) == list(
        range(130)
    )


def test_outcome_matching_keeps_all_pairs_for_hot_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "BLOCK_ROWS", 4)
    days = [BASE_TIMESTAMP + timedelta(days=20 * n) for n in range(40)]
    applications = [
        make_submission(n, application_id=1, submitted_at=day)
        for n, day in enumerate(days)
    ]
    outcomes = [make_outcome(n, 1, reported_at=day) for n, day in enumerate(days)]
    data_dir = write_tables(tmp_path / "data")
    for offset in (0, 1):
        append_records(data_dir, "applications", applications[offset::2])
        append_records(data_dir, "loan_outcomes", outcomes[offset::2])
        matches = jobs.stream_outcome_matching(spark, data_dir, tmp_path)
        assert_matches_sql(matches, "stream_outcome_matching", data_dir)


def test_aggregates_survive_replays_restarts_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(running_table, "MIN_CHANGE_SETS", 2)
    rng, amounts_by_key = random.Random(4), {}
    folder = Workspace(spark, tmp_path).folder("table")
    columns = {"key": "int", "total": "bigint", "most": "int"}
    for batch_id in range(8):
        rows = [
            (rng.choice([None, 1, 2, 3]), rng.randint(-5, 9))
            for _ in range(batch_id % 4 * 2)
        ]
        for key, amount in rows:
            amounts_by_key.setdefault(key, []).append(amount)
        batch_df = create_small_df(spark, rows, "key int, total int").selectExpr(
            "*", "total AS most"
        )
        for _ in range(2):
            table = IncrementalAggregateTable(
                folder, columns, {"total": "sum", "most": "max"}
            )
            table.upsert(batch_df, batch_id)
        expected = [
            (key, sum(amounts), max(amounts)) for key, amounts in amounts_by_key.items()
        ]
        assert_same_rows(table.read().collect(), expected)
    assert [version.note for version in folder.versions()].count("snapshot") == 3


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running_table, "MIN_CHANGE_SETS", 1)
    folder = Workspace(spark, tmp_path).folder("table")
    table = IncrementalAggregateTable(
        folder, {"id": "bigint", "n": "bigint"}, {"n": "sum"}
    )
    for batch_id, size in enumerate([50_000, 3, 2, 1]):
        table.upsert(spark.range(size).selectExpr("id", "1L AS n"), batch_id)
    assert [version.note for version in folder.versions()].count("snapshot") == 1
    assert sorted(table.read().filter("n > 1").collect()) == [(0, 4), (1, 3), (2, 2)]


def test_csv_stream_ingests_only_well_formed_valid_loans(spark, awkward_dir, tmp_path):
    jobs.stream_csv_intake(spark, awkward_dir, tmp_path)
    valid_df = jobs.loan_csv_load(spark, awkward_dir).filter(IS_VALID_LOAN)
    assert_same_rows(
        read_ingested_loans(Workspace(spark, tmp_path)).collect(), valid_df.collect()
    )


def test_feature_shift_reuses_initial_baseline_statistics(spark, tmp_path):
    loans = [make_loan(1, age=30), make_loan(2, age=50)]
    data_dir = write_tables(
        tmp_path / "data", loans=loans, applications=[make_submission(1, age=45)]
    )
    jobs.stream_feature_shift(spark, data_dir, tmp_path)
    append_records(data_dir, "loans", [make_loan(3, age=70)])
    append_records(data_dir, "applications", [make_submission(2, age=55)])
    age_shift_df = jobs.stream_feature_shift(spark, data_dir, tmp_path).filter(
        "feature = 'age'"
    )
    assert age_shift_df.select("scaled_mean", "is_shifted").collect() == [(1.0, True)]


@contextmanager
def polling(spark, job, data_dir, out_dir):
    """Run a job in the background and yield a function that waits for a given output row count."""

    def wait_for(reader, rows):
        deadline = time.monotonic() + 120
        while (
            not spark.streams.active
            or reader(Workspace(spark, out_dir)).count() != rows
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, data_dir, out_dir, poll_seconds=1)
        try:
            yield wait_for
        finally:
            queries = spark.streams.active
            for query in queries:
                query.processAllAvailable()
            for query in queries:
                query.stop()
        future.result()


def test_polling_stream_scores_new_files_on_arrival(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", applications=[make_submission(1)])
    with polling(spark, jobs.applicant_stream_scoring, data_dir, tmp_path) as wait_for:
        wait_for(decision_log, rows=1)
        append_records(
            data_dir,
            "applications",
            [make_submission(1), make_submission(2, credit_score=400)],
        )
        wait_for(decision_log, rows=2)
    decisions = decision_log(Workspace(spark, tmp_path)).select(
        "submission_id", "decision"
    )
    assert sorted(decisions.collect()) == [(1, "APPROVE"), (2, "REJECT")]


def test_polling_stream_updates_per_file_counts_as_log_grows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", loan_csv_lines=[make_csv_line(1, make_csv_text(1))]
    )
    with polling(spark, jobs.stream_csv_intake, data_dir, tmp_path) as wait_for:
        wait_for(file_tallies, rows=1)
        append_records(
            data_dir, "loan_csv_lines", [make_csv_line(2, "no loan", file_name="b.csv")]
        )
        wait_for(file_tallies, rows=2)
    assert_matches_sql(
        file_tallies(Workspace(spark, tmp_path)), "stream_csv_intake", data_dir
    )
