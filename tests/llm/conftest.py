"""Shared document fixtures for the corpus tests."""

import pytest

from tests.builders import read_records
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, add_clashing_columns


@pytest.fixture(scope="session")
def sample_rows(small_dir):
    """The ``(doc_id, text)`` tuples of 200 sample documents."""
    return [
        (row["doc_id"], row["text"]) for row in read_records(small_dir, "documents")
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, long and duplicate documents, with extra columns to test name collisions."""
    return add_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def mixed_rows(sample_rows):
    """The edge-case rows plus the sample rows with offset IDs."""
    return [*EDGE_CASE_ROWS, *((doc_id + 100, text) for doc_id, text in sample_rows)]


@pytest.fixture(scope="session")
def mixed_dir(spark, mixed_rows, tmp_path_factory):
    """Data directory with ``mixed_rows`` as ``documents``. Languages and some sources are null."""
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(spark, mixed_rows).selectExpr(
        "*",
        "string(NULL) AS lang",
        "concat('s', doc_id % 3) AS source",
        "bigint(NULL) AS n_chars",
    )
    add_clashing_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)
