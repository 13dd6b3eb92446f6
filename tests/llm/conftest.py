import pytest
from pyspark.sql import DataFrame

from barsmith.staging import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, create_text_df, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Provide documents with nulls, empty and very long texts, duplicate rows and ids, and conflicting column names."""
    return materialize(
        with_conflicting_columns(create_text_df(spark, EDGE_CASE_ROWS)), "odd-docs"
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return materialize(with_conflicting_columns(create_text_df(spark, [])), "no-docs")
