"""Merge inbound upserts into existing tables by natural key. Each upsert contains a full row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ingest.loads import load_inserts
from ledgerloom.ingest.quarantine import (
    flag_orphans,
    quarantine_by_id,
    get_rejected_records,
)
from ledgerloom.ingest.records import validate_records, filter_records, to_typed_rows
from ledgerloom.operators.changes import union_by_name, upsert
from ledgerloom.operators.joins import filter_to_matching_keys
from ledgerloom.operators.ranking import get_latest_per_key
from ledgerloom.schema import (
    INBOUND_RECORDS,
    INVENTORY,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    SALES_ORDERS,
    Table,
    plain_table,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import StateStore, Transaction
from ledgerloom.sources.tables import scan_table

_ARRIVAL_COLUMNS = {"received_at": "timestamp", "record_id": "bigint"}


def upsert_inventory(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert stock levels by product and warehouse. Stale records never overwrite newer ones."""
    records = scan_table(spark, data_dir, INBOUND_RECORDS)
    merged = merge_upserts(
        open_state(spark, data_dir, state_dir), records, INVENTORY, version="updated_at"
    )
    return merged.drop("record_id")


def merge_order_changes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert sales orders by order number, keeping the most recently received version."""
    records = scan_table(spark, data_dir, INBOUND_RECORDS)
    return merge_upserts(open_state(spark, data_dir, state_dir), records, SALES_ORDERS)


def merge_product_changes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Load inbound product categories, then upsert products by SKU, keeping the most recently received version."""
    records = scan_table(spark, data_dir, INBOUND_RECORDS)
    state = open_state(spark, data_dir, state_dir)
    with state.transaction() as transaction:
        load_inserts(
            transaction,
            filter_records(records, PRODUCT_CATEGORIES, "insert"),
            [PRODUCT_CATEGORIES],
        )
    return merge_upserts(state, records, PRODUCTS)


def merge_upserts(
    state: StateStore, records: DataFrame, table: Table, version: str | None = None
) -> DataFrame:
    """Apply a table's upsert records, quarantining invalid and orphaned ones.

    ``version`` names the column that determines which row is newer. If omitted, arrival order is used,
    including against records from previous merges.
    Existing rows keep their ids, new rows get unused ids, and source-provided ids are ignored. Returns the full
    table with ``merge_result`` (inserted, updated or kept) and the ``record_id`` that was applied.
    """
    upserts = filter_records(records, table, "upsert")
    with state.transaction() as transaction:
        validated = transaction.materialize(
            validate_records(upserts.distinct()).drop("payload", "faults")
        )
        typed_rows = to_typed_rows(validated, table)
        flagged = flag_orphans(typed_rows, table, transaction.read)
        is_orphan = F.col("orphan_reason").isNotNull()
        orphans = flagged.filter(is_orphan).selectExpr(
            "record_id", "'orphan' AS outcome", "orphan_reason AS reason"
        )
        writes = (
            lambda: quarantine_by_id(
                transaction,
                upserts,
                union_by_name(get_rejected_records(validated), orphans),
            ),
            lambda: _merge_latest(
                transaction, table, flagged.filter(~is_orphan), typed_rows, version
            ),
        )
        _, merged = run_concurrently(state.spark, lambda write: write(), writes)
    return merged.fillna({"merge_result": "kept"})


def _merge_latest(
    transaction: Transaction,
    table: Table,
    accepted: DataFrame,
    batch: DataFrame,
    version: str | None,
) -> DataFrame:
    """Merge the latest ``accepted`` row per key. ``batch`` is a superset that can be read without a join."""
    keys = table.unique_key
    latest = get_latest_versions(accepted, table, version)
    if not version:
        latest = _filter_newer_changes(
            latest,
            filter_to_matching_keys(
                transaction.read(get_change_log_table(table)), batch, keys
            ),
            keys,
        )
    with_ids = transaction.materialize(transaction.with_new_ids(table, latest, keys))
    if not version:
        transaction.append(
            get_change_log_table(table), with_ids.select(*keys, *_ARRIVAL_COLUMNS)
        )
    source = with_ids.select(*table.columns, "record_id")
    return transaction.merge(
        table,
        source,
        keys,
        lambda target: upsert(target, source, keys, version=version),
    )


def get_latest_versions(
    df: DataFrame, table: Table, version: str | None = None
) -> DataFrame:
    """Return the latest typed record per natural key, breaking ties by highest record id."""
    return get_latest_per_key(
        df, table.unique_key, [version or "received_at", "record_id"]
    )


def get_change_log_table(table: Table) -> Table:
    """Return the change log table, which holds the natural key and arrival columns of each applied upsert."""
    return plain_table(
        f"{table.name}_changes",
        **{key: table.type_of(key) for key in table.unique_key},
        **_ARRIVAL_COLUMNS,
    )


def _filter_newer_changes(
    changes: DataFrame, change_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    last_applied = change_log.groupBy(*keys).agg(
        F.max(F.struct(*_ARRIVAL_COLUMNS)).alias("applied")
    )
    is_newer = F.col("applied").isNull() | (
        F.struct(*_ARRIVAL_COLUMNS) > F.col("applied")
    )
    return (
        changes.join(last_applied, list(keys), "left").filter(is_newer).drop("applied")
    )
