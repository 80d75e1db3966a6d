import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(sample_source) -> list[dict]:
    """Load the sample corpus of synthetic documents in four languages."""
    return pq.read_table(f"{sample_source}/documents.parquet").to_pylist()
