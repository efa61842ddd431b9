"""Helpers for building landing tables and for reading them without Spark."""

import uuid
from collections import namedtuple
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources.landing import LANDING_SCHEMAS, table_uri


def _arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(LANDING_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_landing(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file of rows to each named landing table under ``data_dir``."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def read_landed_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read the rows of a landing table as named tuples."""
    row_type = namedtuple(table_name, LANDING_SCHEMAS[table_name].names)
    return [
        row_type(**values)
        for values in pq.read_table(table_uri(data_dir, table_name)).to_pylist()
    ]


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the landing tables and return an Arrow table."""
    connection = duckdb.connect()
    for table_name in LANDING_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{table_uri(data_dir, table_name)}')"
        )
    return connection.sql(query).to_arrow_table()


def create_landing_df(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the given landing table."""
    return spark.createDataFrame(
        _arrow_table(table_name, rows), LANDING_SCHEMAS[table_name]
    )


def workbook_files(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    """Create a DataFrame of sales workbook files from a mapping of path to content."""
    return create_landing_df(
        spark,
        "workbook_files",
        [(path, datetime(2023, 1, 1), content) for path, content in files.items()],
    )
