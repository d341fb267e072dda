"""Maintain the daily sales summary: order count, revenue and average order value per UTC day."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP, get_utc_date
from ledgerloom.functions.dates import timestamp_lit
from ledgerloom.ingest.merges import get_latest_versions
from ledgerloom.ingest.records import parse_valid_rows
from ledgerloom.jobs.runner import Job, run_job
from ledgerloom.operators.changes import apply_defaults, upsert
from ledgerloom.reports.sales import (
    LOOKBACK_DAYS,
    aggregate_daily_sales,
    filter_orders_in_lookback,
)
from ledgerloom.schema import (
    CUSTOMERS,
    DAILY_SALES_SUMMARY,
    INBOUND_RECORDS,
    SALES_ORDERS,
)
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import Transaction
from ledgerloom.sources.tables import scan_tables


def upsert_summary(
    transaction: Transaction, totals: DataFrame, clock: datetime
) -> DataFrame:
    """Upsert daily ``totals`` into the summary. Existing rows keep their ids, and no rows are deleted.

    Returns the full summary with ``merge_result``. The table has only one row per day, so it is fully rewritten.
    """
    keys = DAILY_SALES_SUMMARY.unique_key
    updates = apply_defaults(
        transaction.with_new_ids(DAILY_SALES_SUMMARY, totals, keys),
        DAILY_SALES_SUMMARY,
        clock,
    )
    return transaction.replace(
        DAILY_SALES_SUMMARY,
        upsert(transaction.read(DAILY_SALES_SUMMARY), updates, keys),
    )


def _refresh_summary(
    transaction: Transaction, clock: datetime, lookback_days: int, future_orders: bool
) -> DataFrame:
    recent_partitions = transaction.read_periods(
        SALES_ORDERS, get_utc_date(clock) - timedelta(days=lookback_days)
    )
    orders = filter_orders_in_lookback(recent_partitions, clock, lookback_days)
    if not future_orders:
        orders = orders.filter(F.col("order_date") <= timestamp_lit(clock))
    upserted = upsert_summary(transaction, aggregate_daily_sales(orders), clock).filter(
        F.col("merge_result") != "kept"
    )
    for change_type, row_count in upserted.groupBy("merge_result").count().collect():
        transaction.changes[DAILY_SALES_SUMMARY.name, change_type] += row_count
    return upserted


def build_refresh_job(
    lookback_days: int = LOOKBACK_DAYS, future_orders: bool = True
) -> Job:
    """Build the job that aggregates orders in the lookback window. ``future_orders`` includes those after ``clock``."""
    message = f"summary upserted for last {lookback_days} days"
    job = Job("job_daily_sales_summary", DAILY_SALES_SUMMARY, _refresh_summary, message)
    return job.configured(lookback_days=lookback_days, future_orders=future_orders)


REFRESH_SUMMARY_JOB = build_refresh_job()


def refresh_daily_sales_summary(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Refresh the summary starting ``lookback_days`` before the UTC date of ``clock``, and return the full table."""
    state = open_state(spark, data_dir, state_dir)
    run_job(state, build_refresh_job(lookback_days), clock)
    return state.read(DAILY_SALES_SUMMARY)


def backfill_daily_sales_summary(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
) -> DataFrame:
    """Backfill the summary from the entire order history, and return the full table."""
    state = open_state(spark, data_dir, state_dir)
    with state.transaction() as transaction:
        upsert_summary(
            transaction, aggregate_daily_sales(transaction.read(SALES_ORDERS)), clock
        )
    return state.read(DAILY_SALES_SUMMARY)


def find_stale_days(
    summary: DataFrame, orders: DataFrame, clock: datetime
) -> DataFrame:
    """Simulate a summary refresh at ``clock`` and reconcile the result with totals recomputed from ``orders``.

    The refresh misses changes before its lookback window, and days whose last order was cancelled or moved.
    ``stale`` flags the days that would remain incorrect or missing.
    """
    expected = aggregate_daily_sales(orders).select(
        "summary_date",
        F.col("total_orders").alias("true_orders"),
        F.col("total_revenue").alias("true_revenue"),
    )
    in_lookback = F.col("summary_date") >= get_utc_date(clock) - timedelta(
        days=LOOKBACK_DAYS
    )
    is_refreshed = in_lookback & F.col("true_orders").isNotNull()
    compared = summary.join(expected, "summary_date", "full").select(
        "summary_date",
        F.when(is_refreshed, F.col("true_orders"))
        .otherwise(F.col("total_orders"))
        .alias("total_orders"),
        F.when(is_refreshed, F.col("true_revenue"))
        .otherwise(F.col("total_revenue"))
        .alias("total_revenue"),
        F.zeroifnull("true_orders").alias("true_orders"),
        F.zeroifnull("true_revenue").alias("true_revenue"),
    )
    totals_match = F.equal_null("total_orders", "true_orders") & F.equal_null(
        "total_revenue", "true_revenue"
    )
    return compared.withColumn("stale", ~totals_match)


def find_stale_summary_days(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACT_TIMESTAMP
) -> DataFrame:
    """Flag the days of a backfilled summary that pending order upserts would leave stale; see ``find_stale_days``."""
    orders, records, customers = scan_tables(
        spark, data_dir, SALES_ORDERS, INBOUND_RECORDS, CUSTOMERS
    )
    changes = parse_valid_rows(records, SALES_ORDERS, "upsert")
    accepted = changes.join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "semi"
    )
    columns = ["order_no", "status", "order_date", "total_amount"]
    updated_orders = upsert(
        orders.select(*columns),
        get_latest_versions(accepted, SALES_ORDERS).select(*columns),
        ["order_no"],
    )
    return find_stale_days(aggregate_daily_sales(orders), updated_orders, clock)
