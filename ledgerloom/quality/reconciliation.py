"""Reconciliation checks across orders, line items, invoices and payments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.facts import is_unsettled, exclude_cancelled, aggregate_payments
from ledgerloom.functions.dates import is_within_gap, utc_date
from ledgerloom.operators.ordered import with_preceding_aggregates
from ledgerloom.schema import (
    BOOKED_PURCHASE_ITEMS,
    BOOKED_PURCHASE_ORDERS,
    INVOICES,
    PAYMENTS,
    SALES_ORDER_ITEMS,
    SALES_ORDERS,
)
from ledgerloom.sources.tables import scan_table, scan_tables


def find_total_mismatches(
    orders: DataFrame, items: DataFrame, *extra_columns: str
) -> DataFrame:
    """Find orders of any status whose header total does not exactly match the sum of their line items."""
    line_totals = items.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("line_total"),
    )
    line_total = F.zeroifnull("line_total").cast("decimal(34,2)")
    return (
        orders.select(F.col("id").alias("order_id"), *extra_columns, "total_amount")
        .join(line_totals, "order_id", "left")
        .withColumns(
            {
                "line_count": F.zeroifnull("line_count"),
                "line_total": line_total,
                "difference": (F.col("total_amount") - line_total).cast(
                    "decimal(34,2)"
                ),
            }
        )
        .filter(F.col("difference") != 0)
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales order totals with their line items; see ``find_total_mismatches``."""
    return find_total_mismatches(
        *scan_tables(spark, data_dir, SALES_ORDERS, SALES_ORDER_ITEMS)
    )


def reconcile_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked purchase order totals with their line items; see ``find_total_mismatches``."""
    orders, items = scan_tables(
        spark, data_dir, BOOKED_PURCHASE_ORDERS, BOOKED_PURCHASE_ITEMS
    )
    lines = items.withColumnsRenamed({"po_id": "order_id", "unit_cost": "unit_price"})
    return find_total_mismatches(
        orders, lines, "po_no", "supplier_id", "status"
    ).withColumnRenamed("order_id", "po_id")


def find_billing_discrepancies(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one row per order and type of billing discrepancy, ignoring cancelled invoices."""
    invoice_totals = (
        exclude_cancelled(invoices)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("invoices"),
            F.sum("amount").alias("billed"),
            F.min("issue_date").alias("first_issued"),
        )
    )
    status = F.col("status")
    is_billed = F.col("invoices").isNotNull()
    checks = {
        "unbilled": status.isin("shipped", "completed") & ~is_billed,
        "billed_cancelled": (status == "cancelled") & is_billed,
        "amount_differs": F.col("billed") != F.col("total_amount"),
        "predated": F.col("first_issued") < utc_date("order_date"),
    }
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        orders.withColumnRenamed("id", "order_id")
        .join(invoice_totals, "order_id", "left")
        .select(
            "order_id",
            F.explode(findings).alias("finding"),
            "total_amount",
            F.zeroifnull("invoices").alias("invoice_count"),
            F.zeroifnull("billed").alias("billed"),
        )
    )


def reconcile_order_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are unbilled, billed incorrectly or billed too early; see ``find_billing_discrepancies``."""
    return find_billing_discrepancies(
        *scan_tables(spark, data_dir, SALES_ORDERS, INVOICES)
    )


def find_payment_discrepancies(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Find invoices whose status or amount is inconsistent with their payments, and payments with no invoice."""
    status = F.col("status")
    amount = F.col("amount")
    paid_total = F.col("paid_total")
    finding = (
        F.when(status.isNull(), "no_invoice")
        .when(status == "cancelled", F.when(paid_total != 0, "paid_cancelled"))
        .when((F.col("payment_count") > 0) & (paid_total > amount), "overpaid")
        .when((status == "paid") & (paid_total < amount), "short")
        .when(is_unsettled() & (paid_total == amount), "unmarked")
    )
    return (
        invoices.withColumnRenamed("id", "invoice_id")
        .join(aggregate_payments(payments), "invoice_id", "full")
        .withColumns(
            {name: F.zeroifnull(name) for name in ("payment_count", "paid_total")}
        )
        .select(
            "invoice_id",
            finding.alias("finding"),
            status,
            amount,
            "payment_count",
            paid_total,
        )
        .filter(F.col("finding").isNotNull())
    )


def reconcile_invoice_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoices with their payments; see ``find_payment_discrepancies``."""
    return find_payment_discrepancies(*scan_tables(spark, data_dir, INVOICES, PAYMENTS))


def find_repeated_payments(payments: DataFrame, within: timedelta) -> DataFrame:
    """Find payments made at most ``within`` after the previous one with the same invoice, amount and method."""
    lag_columns = {"previous_id": F.col("id"), "previous_at": F.col("paid_at")}
    return (
        with_preceding_aggregates(
            payments,
            ["invoice_id", "amount", "method"],
            ["paid_at", "id"],
            last=lag_columns,
        )
        .filter(is_within_gap("previous_at", "paid_at", within))
        .select("id", "invoice_id", "amount", "paid_at", "previous_id")
    )


def find_duplicate_payments(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find likely duplicate payments; see ``find_repeated_payments``."""
    return find_repeated_payments(scan_table(spark, data_dir, PAYMENTS), within)
