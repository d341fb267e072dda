"""Open alerts when stock runs low, and resolve them when it recovers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP
from ledgerloom.functions.dates import timestamp_lit
from ledgerloom.jobs.runner import Job, run_job
from ledgerloom.operators.changes import update_where
from ledgerloom.operators.joins import lookup_join
from ledgerloom.schema import INVENTORY, PRODUCTS, STOCK_ALERTS
from ledgerloom.sources.extract import create_empty_df
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import Transaction
from ledgerloom.sources.tables import scan_tables

STOCK_KEY = list(INVENTORY.unique_key)


def find_low_stock(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return inventory rows for active products at or below their reorder level, with ``reorder_level`` added."""
    reorder_levels = products.filter("is_active").select(
        F.col("id").alias("product_id"), "reorder_level"
    )
    return lookup_join(inventory, reorder_levels, ["product_id"], "inner").filter(
        F.col("quantity") <= F.col("reorder_level")
    )


def low_stock_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every active product and warehouse that is low on stock, whether or not it has an open alert."""
    low_stock = find_low_stock(*scan_tables(spark, data_dir, INVENTORY, PRODUCTS))
    return low_stock.select(*STOCK_KEY, "quantity", "reorder_level")


def filter_open_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter(F.col("alert_status") == "open")


def suppress_open_alerts(candidates: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the candidates with no open alert for their product and warehouse. Resolved alerts are ignored."""
    return candidates.join(
        filter_open_alerts(alerts).select(*STOCK_KEY).distinct(), STOCK_KEY, "anti"
    )


def raise_alerts(
    transaction: Transaction, low_stock: DataFrame, created_at: Column
) -> DataFrame:
    """Append an alert for each ``low_stock`` row with no open alert. Expects one row per product and warehouse."""
    alerts = suppress_open_alerts(low_stock, transaction.read(STOCK_ALERTS)).select(
        *STOCK_KEY,
        F.col("quantity").alias("current_qty"),
        "reorder_level",
        F.lit("open").alias("alert_status"),
        created_at.alias("created_at"),
    )
    return transaction.append(
        STOCK_ALERTS, transaction.with_new_ids(STOCK_ALERTS, alerts, STOCK_KEY)
    )


def _check_stock(transaction: Transaction, clock: datetime) -> DataFrame:
    return raise_alerts(
        transaction,
        find_low_stock(transaction.read(INVENTORY), transaction.read(PRODUCTS)),
        timestamp_lit(clock),
    )


CHECK_STOCK_JOB = Job(
    "job_check_low_stock", STOCK_ALERTS, _check_stock, "{count} new alert(s)"
)


def check_low_stock(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
) -> DataFrame:
    """Create alerts for low stock that has no open alert. Returns the new alerts, or an empty DataFrame on failure."""
    run = run_job(open_state(spark, data_dir, state_dir), CHECK_STOCK_JOB, clock)
    return create_empty_df(spark, STOCK_ALERTS.ddl) if run.rows is None else run.rows


def find_recovered_stock(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product and warehouse keys stocked above the current reorder level, including inactive products."""
    reorder_levels = products.select(F.col("id").alias("product_id"), "reorder_level")
    return (
        inventory.join(reorder_levels, "product_id")
        .filter(F.col("quantity") > F.col("reorder_level"))
        .select(*STOCK_KEY)
    )


def mark_alerts_resolved(alerts: DataFrame, recovered: DataFrame) -> DataFrame:
    """Return all alerts, with open alerts for recovered stock set to ``resolved`` and flagged as ``resolved_now``."""
    joined = alerts.join(
        recovered.withColumn("recovered", F.lit(True)), STOCK_KEY, "left"
    )
    should_resolve = (F.col("alert_status") == "open") & F.col("recovered")
    resolved = update_where(
        joined, should_resolve, {"alert_status": F.lit("resolved")}, flag="resolved_now"
    )
    return resolved.select(*alerts.columns, "resolved_now")


def _write_resolved_alerts(transaction: Transaction) -> DataFrame:
    recovered = find_recovered_stock(
        transaction.read(INVENTORY), transaction.read(PRODUCTS)
    )
    alerts = transaction.update(
        STOCK_ALERTS,
        lambda rows: filter_open_alerts(rows).join(recovered, STOCK_KEY, "semi"),
        lambda rows: mark_alerts_resolved(rows, recovered),
    )
    return alerts.fillna({"resolved_now": False})


RESOLVE_ALERTS_JOB = Job(
    "job_resolve_stock_alerts",
    STOCK_ALERTS,
    lambda transaction, _clock: _write_resolved_alerts(transaction),
    "{count} alert(s) resolved",
)


def resolve_stock_alerts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Resolve open alerts whose stock has recovered, so that a later shortage can trigger a new alert.

    Writes no audit row. Returns the stored table; ``resolved_now`` flags the updated rows.
    """
    with open_state(spark, data_dir, state_dir).transaction() as transaction:
        return _write_resolved_alerts(transaction)
