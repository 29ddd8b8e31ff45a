"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from coldledger.sources import xlsx
from coldledger.sources.tables import TABLE_SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_SQL_TYPES = {"integer": "int", "varchar": "string"}


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all tables as Parquet. Omitted tables are empty; ids default to 1-based row numbers."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        first_column = next(iter(schema))
        rows = []
        for row_number, row in enumerate(tables.get(name, ()), 1):
            values = (
                row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
            )
            rows.append(
                {first_column: row_number} | values
                if first_column.endswith("_id")
                else values
            )
        arrow_schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), table_path(folder, name)
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def make_sheet(rows: Iterable[Sequence]) -> bytes:
    """Build a workbook from rows that may differ in length and cell types."""
    return xlsx.write_sheet(
        pa.record_batch(
            {str(index): [value] for index, value in enumerate(row or [None])}
        )
        for row in rows
    )


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def line(**overrides) -> dict:
    """Build a declaration line that passes the enrichment filters, then apply ``overrides``."""
    return {
        "file_id": 1,
        "delivered_at": datetime(2025, 2, 5, 12),
        "hs_code": 84143000,
        "detailed_description": "scroll compressor QD120",
        "decl_date": "2025/1/6",
        "indian_importer": "Buyer One",
        "quantity_units": "NOS",
        "quantity": 2,
        "total_dollar_amount": 10_000,
        "usd_unit_price": 5_000,
        "total_rupees_amount": 800_000,
        "rupees_unit_price": 400_000,
        "foreign_exporter": "Nordal Works",
        "origin_country": "DENMARK",
    } | overrides


def make_history_row(**overrides) -> dict:
    """Build a row of the flat history table, then apply ``overrides``."""
    history_defaults = {
        "decl_date": "2024-12-31",
        "detailed_description": "SCROLL COMPRESSOR QD120",
        "total_euro_amount": 10_000,
        "euros_unit_price": 5_000,
        "competitor": "Nordal",
        "models": "QD",
        "comp_types": "Scroll",
        "comp_family": "Fixed",
        "decl_year": 2024,
        "decl_month": 12,
    }
    return line() | history_defaults | overrides


def parse_day(text: str | None, date_format: str) -> date | None:
    try:
        parsed = datetime.strptime(text or "", date_format).date()
    except ValueError:
        return None
    return (
        parsed
        if text.isascii() and " " not in text and ("/" in text or len(text) == 10)
        else None
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB and return its schema, using Spark type names, and its rows."""
    with connect_duckdb(data_dir) as connection:
        column_info = connection.sql(f"DESCRIBE {statement}").fetchall()
        dtypes = [
            (name, _SQL_TYPES.get(dtype.lower(), dtype.lower()))
            for name, dtype, *_ in column_info
        ]
        return dtypes, connection.sql(statement).fetchall()


def collect_column(df: DataFrame, column: str, order_by: str = "line_id") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates, with a tolerance for floats."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 5) if isinstance(value, float) else -math.inf for value in row
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
