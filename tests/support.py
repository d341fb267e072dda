"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.clock import EXTRACT_TIMESTAMP, UTC
from ledgerloom.crosscheck import get_excluded_columns, build_crosscheck_sql
from ledgerloom.schema import (
    EXTRACTED_TABLES,
    INBOUND_RECORDS,
    NOW,
    OPTIONAL_TABLES,
    PURCHASE_BOOK,
)

CLOCK = EXTRACT_TIMESTAMP
TODAY = CLOCK.date()
SOURCE_TABLES = (*EXTRACTED_TABLES, *PURCHASE_BOOK, INBOUND_RECORDS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(16,2)": pa.decimal128(16, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def record(
    record_id, table_name, payload, write_mode="insert", received_at=CLOCK, batch_id=1
) -> dict:
    """Build an inbound record. Dict payloads are serialized to JSON; other payloads are passed through."""
    raw_payload = (
        json.dumps(payload, ensure_ascii=False)
        if isinstance(payload, dict)
        else payload
    )
    return dict(
        zip(
            INBOUND_RECORDS.columns,
            (record_id, batch_id, received_at, table_name, write_mode, raw_payload),
        )
    )


def _get_field_value(field, row: dict, row_number: int):
    """Return the row's value, falling back to the column default, then a placeholder for required and ID fields."""
    if field.name in row:
        value = row[field.name]
    elif field.default is not None:
        value = CLOCK if field.default is NOW else field.default
    elif field.required or field.name == "id":
        value = {"string": f"X{row_number}", "date": TODAY}.get(field.type, row_number)
    else:
        value = None
    return (
        Decimal(value)
        if value is not None and field.type.startswith("decimal")
        else value
    )


def arrow_table(table, rows) -> pa.Table:
    columns = {
        field.name: pa.array(
            [_get_field_value(field, row, n) for n, row in enumerate(rows, 1)],
            _ARROW_TYPES[field.type],
        )
        for field in table.fields
    }
    return pa.table(columns)


def create_df(spark, table, rows):
    """Create a DataFrame with the table's schema from dicts that specify only the columns under test."""
    return spark.createDataFrame(arrow_table(table, rows))


def write_extract(extract_dir: Path, tables: dict) -> str:
    for table in (
        *SOURCE_TABLES,
        *(table for table in OPTIONAL_TABLES if table.name in tables),
    ):
        pq.write_table(
            arrow_table(table, tables.get(table.name, [])),
            extract_dir / f"{table.name}.parquet",
        )
    return str(extract_dir)


def add_files(extract_dir: Path, tables: dict) -> str:
    """Append a Parquet file to each given table in an extract that stores tables as directories."""
    for table in SOURCE_TABLES:
        table_dir = extract_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if table.name in tables:
            pq.write_table(
                arrow_table(table, tables[table.name]),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
    return str(extract_dir)


def values(df, *columns) -> list:
    """Collect rows as sorted tuples, or as sorted scalars for a single column. Timestamps are in UTC."""
    rows = [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def duckdb_rows(extract_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{extract_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert multiset equality, including column names and order. Floats are compared to 12 significant digits."""

    def to_multiset(rows):
        return Counter(
            tuple(
                (k, f"{v:.12g}" if isinstance(v, float) else v) for k, v in row.items()
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(df, query_name: str, extract_dir: str) -> None:
    actual = df.drop(*get_excluded_columns(query_name)).toArrow().to_pylist()
    assert_same_rows(actual, duckdb_rows(extract_dir, build_crosscheck_sql(query_name)))


@contextmanager
def settings(spark, overrides: dict):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
