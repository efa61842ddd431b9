import pytest
from pyspark.sql import functions as F

from shelfcast.llm.pieces import PieceModel
from shelfcast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    write_corpus,
)


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_corpus_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with edge-case texts and IDs, plus extra map columns that Spark cannot compare or hash."""
    return documents(spark, EDGE_CASE_DOCUMENTS).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.expr("map('mine', 1)"))
    )


@pytest.fixture(scope="session")
def odd_results():
    """Helper that collects an operator's output on ``odd_docs``, asserting all rows and extra columns are preserved."""

    def collect_and_validate(result_df):
        rows = result_df.collect()
        assert sorted(str(row.doc_id) for row in rows) == sorted(
            str(doc_id) for doc_id, _ in EDGE_CASE_DOCUMENTS
        )
        assert all(
            row[name] == {"mine": 1} for row in rows for name in CLASHING_COLUMNS
        )
        return rows

    return collect_and_validate


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def pieces():
    return PieceModel.load()
