"""Simple queries on the stored tables for spot-checking job output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import get_top_n
from ledgerloom.schema import (
    CRON_JOB_LOGS,
    DAILY_SALES_SUMMARY,
    EXCHANGE_RATES,
    INVENTORY,
    INVOICES,
    JOB_RUN_DETAILS,
    PRODUCTS,
    STOCK_ALERTS,
)
from ledgerloom.sources.tables import scan_table, scan_tables


def list_recent_job_logs(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the latest audit log entries across all jobs, breaking ties by highest id."""
    return get_top_n(
        scan_table(spark, data_dir, CRON_JOB_LOGS),
        [F.desc("run_at"), F.desc("id")],
        count,
    )


def list_recent_job_runs(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the latest runs in the scheduler's history. Runs that have not started yet sort first."""
    runs = scan_table(spark, data_dir, JOB_RUN_DETAILS)
    latest_runs = get_top_n(
        runs, [F.desc_nulls_first("start_time"), F.desc("id")], count
    )
    return latest_runs.select(
        "place", "jobname", "status", "return_message", "start_time"
    )


def list_recent_exchange_rates(
    spark: SparkSession, data_dir: str, count: int = 8
) -> DataFrame:
    """List the latest quotes across all currency pairs. A pair can appear more than once."""
    return get_top_n(
        scan_table(spark, data_dir, EXCHANGE_RATES),
        [F.desc("fetched_at"), F.desc("id")],
        count,
    )


def list_overdue_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices whose stored status is ``overdue``, regardless of their dates and payments."""
    return scan_table(spark, data_dir, INVOICES).filter(F.col("status") == "overdue")


def list_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full daily sales summary. For an extract, it is empty until a job writes it to a state directory."""
    return scan_table(spark, data_dir, DAILY_SALES_SUMMARY)


def list_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all open and resolved alerts with the product's ``sku`` and the warehouse's ``quantity_now``."""
    alerts, products, inventory = scan_tables(
        spark, data_dir, STOCK_ALERTS, PRODUCTS, INVENTORY
    )
    stock = inventory.select(
        "product_id", "warehouse", F.col("quantity").alias("quantity_now")
    )
    return (
        alerts.join(
            products.select(F.col("id").alias("product_id"), "sku"),
            "product_id",
            "left",
        )
        .join(stock, ["product_id", "warehouse"], "left")
        .select(*STOCK_ALERTS.columns, "sku", "quantity_now")
    )
