"""Migrate the buyers' purchase book into the ERP tables, applying constraints that the source never enforced."""

from collections import Counter
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.clock import EXTRACT_TIMESTAMP
from ledgerloom.ingest.inserts import OUTCOMES, ConstraintViolation, insert_rows
from ledgerloom.ingest.quarantine import quarantine_rows
from ledgerloom.operators.joins import exclude_existing_keys
from ledgerloom.schema import (
    PURCHASE_BOOK,
    PURCHASE_ORDER_ITEMS,
    PURCHASE_ORDERS,
    SUPPLIERS,
    Table,
    plain_table,
)
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import Transaction

_TARGET_TABLES = (SUPPLIERS, PURCHASE_ORDERS, PURCHASE_ORDER_ITEMS)


def insert_purchase_book(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
) -> DataFrame:
    """Load the purchase book's suppliers, orders and line items with one atomic insert per table.

    If an insert is rejected, the violating rows are quarantined and the rest are retried. Line items get new ids.
    Later runs process only newly added rows. Returns one row of counts per table and attempt.
    """
    report = []
    with open_state(spark, data_dir, state_dir).transaction() as transaction:
        for source, target in zip(PURCHASE_BOOK, _TARGET_TABLES):
            processed_ids_table = plain_table(f"offered_{source.name}", id="bigint")
            new_rows = exclude_existing_keys(
                transaction.read(source), transaction.read(processed_ids_table), ["id"]
            )
            transaction.append(processed_ids_table, new_rows.select("id"))
            if target is PURCHASE_ORDER_ITEMS:
                new_rows = new_rows.withColumnRenamed("id", "booked_id")
            report += _attempt_inserts(
                transaction,
                target,
                new_rows,
                transaction.changes[processed_ids_table.name, "inserted"],
                clock,
            )
    return spark.createDataFrame(pa.Table.from_pylist(report))


def _attempt_inserts(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    row_count: int,
    clock: datetime,
) -> Iterator[dict]:
    def build_report_row(
        attempt: int, input_count: int, violation_counts: Counter[str]
    ) -> dict:
        return {
            "table_name": table.name,
            "attempt": pa.scalar(attempt, pa.int32()),
            "outcome": "refused" if violation_counts else "inserted",
            "rows_offered": input_count,
            **{f"{outcome}_rows": violation_counts[outcome] for outcome in OUTCOMES},
            "table_rows": transaction.read(table).count(),
        }

    try:
        insert_rows(transaction, table, df, clock)
    except ConstraintViolation as error:
        yield build_report_row(1, row_count, error.bad_rows)
        quarantine_rows(transaction, table, error.rows.filter("outcome IS NOT NULL"))
        insert_rows(
            transaction,
            table,
            error.rows.filter("outcome IS NULL").select(*df.columns),
            clock,
        )
        yield build_report_row(2, row_count - error.bad_rows.total(), Counter())
    else:
        yield build_report_row(1, row_count, Counter())
    if not transaction.paths(table):
        transaction.compact(table)
