"""Fixtures for edge-case and empty document DataFrames."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
