"""Business logic shared by jobs and reports: order filters, payment totals and invoice balances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exclude_cancelled(df: DataFrame) -> DataFrame:
    """Filter out cancelled orders or invoices. Drafts and future-dated rows are kept."""
    return df.filter(F.col("status") != "cancelled")


def join_order_lines(
    items: DataFrame, orders: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Inner join line items to the given orders, adding ``order_columns``."""
    return items.join(
        orders.select(F.col("id").alias("order_id"), *order_columns), "order_id"
    )


def sum_quantity_by_product(df: DataFrame, output_column: str) -> DataFrame:
    """Sum ``quantity`` per product into ``output_column``, including negative quantities."""
    return df.groupBy("product_id").agg(F.sum("quantity").alias(output_column))


def is_unsettled() -> Column:
    """Return whether an invoice's status is pending or overdue."""
    return F.col("status").isin("pending", "overdue")


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Compute ``payment_count``, ``paid_total`` and ``last_paid_at`` per ``invoice_id``, including refunds."""
    return payments.groupBy("invoice_id").agg(
        F.count("*").alias("payment_count"),
        F.sum("amount").alias("paid_total"),
        F.max("paid_at").alias("last_paid_at"),
    )


def with_payment_totals(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Add payment aggregates and the outstanding ``balance`` to invoices. Count and total default to zero."""
    totals = aggregate_payments(payments).withColumnRenamed("invoice_id", "id")
    return invoices.join(totals, "id", "left").withColumns(
        {
            "payment_count": F.zeroifnull("payment_count"),
            "paid_total": F.zeroifnull("paid_total"),
            "balance": (F.col("amount") - F.zeroifnull("paid_total")).cast(
                "decimal(24,2)"
            ),
        }
    )


def get_open_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return pending and overdue invoices with a positive ``balance``."""
    return with_payment_totals(invoices.filter(is_unsettled()), payments).filter(
        F.col("balance") > 0
    )
