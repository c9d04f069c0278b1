"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import make_edge_case_tables, make_single_class_tables
from tests.builders import make_loan, make_submission, write_tables
from tests.scaling_down import as_if_large, in_tiny_slices


@pytest.fixture(scope="session")
def spark():
    """Local Spark session in a time zone far from UTC, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Queries this small spend most of their time generating and compiling code.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Data directory with about 1,000 loans."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Data directory with about 10,000 loans."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Data directory with a few hundred rows per table, mostly edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def one_class_dir(tmp_path_factory) -> str:
    """Data directory with one non-defaulted loan, one score and a scorecard without terms."""
    return write_tables(
        tmp_path_factory.mktemp("one_class"), **make_single_class_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory whose tables are empty except for the default scorecard."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def risky_dir(tmp_path_factory) -> str:
    """Data directory with 3,000 synthetic loans and 200 applications.

    Default risk depends on the debt-to-income ratio and credit score.
    """
    rng = random.Random(3)
    loans = []
    applications = []
    for application_id in range(3000):
        attributes = {
            "annual_income": rng.randint(10**4, 10**5),
            "credit_score": rng.randint(300, 850),
            "delinq_2yrs": rng.randint(0, 4),
            "dti_ratio": rng.random(),
        }
        default_probability = (
            attributes["dti_ratio"] * (850 - attributes["credit_score"]) / 550
        )
        loans.append(
            make_loan(
                application_id,
                **attributes,
                is_default=int(rng.random() < default_probability),
            )
        )
        applications.append(make_submission(application_id, **attributes))
    data_dir = tmp_path_factory.mktemp("risky")
    return write_tables(data_dir, loans=loans, applications=applications[:200])


@pytest.fixture
def as_large_book(spark):
    """Force model fitting to use the large-dataset code path on small inputs."""
    with as_if_large(spark):
        yield


@pytest.fixture
def tiny_slices(spark):
    """Spread small inputs over many partitions and slices to simulate a large table."""
    with in_tiny_slices(spark):
        yield
