"""Document fixtures for checking full-table results against Python and SQL reference implementations."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_dir: str) -> dict[int, dict]:
    """Return the snapshot's documents keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def duck_with_documents(duck, data_dir: str):
    """Return the DuckDB connection with a ``documents`` view registered."""
    duck.execute(
        f"CREATE OR REPLACE VIEW documents AS FROM '{data_dir}/documents.parquet'"
    )
    return duck
