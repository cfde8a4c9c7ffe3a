"""DuckDB fixture for the sample corpus."""

import duckdb
import pytest


@pytest.fixture(scope="session")
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with views over the corpus tables."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
