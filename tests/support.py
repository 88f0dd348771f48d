"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from casemill.schema import (
    CASE_ROWS_SCHEMA,
    COLUMN_TYPES,
    COMPLAINT_RECORDS_SCHEMA,
    CUSTOMER_COLUMNS,
    SHEET_FILES_SCHEMA,
)

SCHEMAS = {
    "case_rows": CASE_ROWS_SCHEMA,
    "sheet_files": SHEET_FILES_SCHEMA,
    "complaint_records": COMPLAINT_RECORDS_SCHEMA,
    "customer_records": "record_id bigint, "
    + ", ".join(
        f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in CUSTOMER_COLUMNS
    ),
    "client_profiles": "profile_id string, phone_number string, phone_number2 string",
    "region_reviews": "review_id bigint, row_id bigint, confirmed_region string",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Records = Iterable[Mapping[str, Any] | tuple]


def make_arrow_table(schema: str, records: Records) -> pa.Table:
    """Build a table from tuples or mappings (missing keys become null). ``schema`` is DDL or an input table name."""
    column_types = dict(
        field.split() for field in SCHEMAS.get(schema, schema).split(",")
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row, strict=True))
        for row in records
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_records_with_ids(
    id_column: str, columns: tuple[str, ...], records: Iterable[tuple]
) -> list[dict[str, Any]]:
    """Build records for a subset of a table's columns, adding a sequential ``id_column`` starting at 1."""
    return [
        {id_column: row_id, **dict(zip(columns, row, strict=True))}
        for row_id, row in enumerate(records, 1)
    ]


def make_df(spark: SparkSession, schema: str, records: Records) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_tables(data_dir: Path, **tables: Records) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result's rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*column_values, strict=True), key=_sort_key)


def run_duckdb(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(statement))


def assert_tables_equal(result_df: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing for floating-point error."""
    actual = result_df.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=False):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert actual.num_rows == expected.num_rows


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(value: Any) -> tuple:
    if isinstance(value, tuple | list):
        return (1, [_sort_key(item) for item in value])
    return (
        (0,)
        if value is None
        else (1, float(f"{value:.9g}") if isinstance(value, float) else value)
    )
