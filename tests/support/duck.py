"""Run SQL in DuckDB against a directory of Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from halocline.plans import sql
from tests.support.tables import SCHEMAS


def query(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(source)]
            )
        return connection.sql(statement).to_arrow_table()


def query_with_shared_ctes(data_dir: str, statement: str) -> pd.DataFrame:
    """Run a query that can reference the CTEs shared by the jobs' SQL statements."""
    return query(data_dir, sql.with_shared_ctes(statement)).to_pandas()
