import os

import pyarrow.parquet as pq
import pytest

from quarterbook.core.frames import create_local_df


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_rows(tables) -> list[tuple]:
    """Return a (doc_id, text) tuple for each sample document."""
    documents = pq.read_table(f"{tables}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture
def documents(spark):
    """Return a factory for multi-partition (doc_id, text) DataFrames, with dummy values in any extra columns."""

    def create_documents_df(rows: list[tuple], *extra_columns: str):
        df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
        return df.selectExpr(
            "*",
            *(f"map('junk', {n}) AS `{name}`" for n, name in enumerate(extra_columns)),
        )

    return create_documents_df
