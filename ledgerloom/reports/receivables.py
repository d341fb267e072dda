"""Accounts receivable reports: aging, daily balances, credit exposure and days to cash.

Refunds and duplicate entries are included as recorded.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP, get_utc_date
from ledgerloom.facts import (
    is_unsettled,
    exclude_cancelled,
    get_open_invoices,
    with_payment_totals,
)
from ledgerloom.functions.dates import utc_date
from ledgerloom.operators.calendar import fill_missing_days
from ledgerloom.operators.changes import union_by_name
from ledgerloom.schema import CUSTOMERS, INVOICES, PAYMENTS, SALES_ORDERS
from ledgerloom.sources.tables import scan_tables

_BILLABLE_STATUSES = ("confirmed", "shipped", "completed")


def _as_money(amount: Column, name: str) -> Column:
    return F.zeroifnull(amount).cast("decimal(24,2)").alias(name)


def compute_aging_buckets(
    invoices: DataFrame, payments: DataFrame, orders: DataFrame, as_of_date: date
) -> DataFrame:
    """Aggregate open balances by customer, currency and aging bucket. Excludes invoices with no matching order."""
    days_past_due = F.datediff(F.lit(as_of_date), "due_date")
    bucket = (
        F.when(days_past_due <= 0, "current")
        .when(days_past_due <= 30, "1-30")
        .when(days_past_due <= 60, "31-60")
        .when(days_past_due <= 90, "61-90")
        .otherwise("over_90")
    )
    return (
        get_open_invoices(invoices, payments)
        .join(
            orders.select(F.col("id").alias("order_id"), "customer_id", "currency"),
            "order_id",
        )
        .groupBy("customer_id", "currency", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("invoice_count"),
            _as_money(F.sum("balance"), "balance"),
            F.min("due_date").alias("oldest_due_date"),
        )
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACT_TIMESTAMP
) -> DataFrame:
    """Report unpaid balances by days past due; see ``compute_aging_buckets``."""
    return compute_aging_buckets(
        *scan_tables(spark, data_dir, INVOICES, PAYMENTS, SALES_ORDERS),
        get_utc_date(clock)
    )


def compute_daily_balances(
    invoices: DataFrame, payments: DataFrame, end_date: date
) -> DataFrame:
    """Compute daily billed and collected amounts, with end-of-day total and past-due balances.

    Prepayments take effect on the invoice's issue date. Each transaction changes the balance on its
    effective date, and the past-due balance on that date or the day after the due date, whichever is later.
    Both balances are therefore running sums by date, which avoids exploding invoices into one row per day.
    """
    active_invoices = exclude_cancelled(invoices).withColumnRenamed("id", "invoice_id")
    billings = active_invoices.select(
        F.col("issue_date").alias("day"), "due_date", F.col("amount").alias("billed")
    )
    receipts = payments.join(
        active_invoices.select("invoice_id", "issue_date", "due_date"), "invoice_id"
    ).select(
        F.greatest(utc_date("paid_at"), "issue_date").alias("day"),
        "due_date",
        F.col("amount").alias("collected"),
    )
    transaction_totals = (
        union_by_name(billings, receipts)
        .groupBy(
            "day", F.greatest("day", F.date_add("due_date", 1)).alias("past_due_from")
        )
        .agg(
            _as_money(F.sum("billed"), "billed"),
            _as_money(F.sum("collected"), "collected"),
        )
    )
    net_change = F.col("billed") - F.col("collected")
    is_past_due = F.col("pos") == 1
    daily_totals = (
        transaction_totals.select(
            "*",
            F.posexplode(F.array("day", "past_due_from")).alias("pos", "balance_date"),
        )
        .groupBy("balance_date")
        .agg(
            _as_money(F.sum(F.when(~is_past_due, F.col("billed"))), "billed"),
            _as_money(F.sum(F.when(~is_past_due, F.col("collected"))), "collected"),
            _as_money(F.sum(F.when(is_past_due, net_change)), "past_due_change"),
        )
    )
    running_window = Window.orderBy("balance_date")
    return fill_missing_days(daily_totals, "balance_date", end_date).select(
        "balance_date",
        "billed",
        "collected",
        _as_money(F.sum(net_change).over(running_window), "balance"),
        _as_money(F.sum("past_due_change").over(running_window), "past_due_balance"),
    )


def daily_receivables_balance(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACT_TIMESTAMP
) -> DataFrame:
    """Report end-of-day receivables through the UTC date of ``clock``; see ``compute_daily_balances``."""
    return compute_daily_balances(
        *scan_tables(spark, data_dir, INVOICES, PAYMENTS), get_utc_date(clock)
    )


def compute_credit_exposure(
    customers: DataFrame, orders: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compare each customer's open invoice balances plus uninvoiced billable orders with their credit limit."""
    open_balance = F.when(is_unsettled() & (F.col("balance") > 0), F.col("balance"))
    billed_orders = (
        with_payment_totals(exclude_cancelled(invoices), payments)
        .groupBy("order_id")
        .agg(F.sum(open_balance).alias("receivable"))
    )
    unbilled_amount = F.when(
        F.col("order_id").isNull() & F.col("status").isin(*_BILLABLE_STATUSES),
        F.col("total_amount"),
    )
    customer_totals = (
        orders.join(billed_orders, F.col("id") == F.col("order_id"), "left")
        .groupBy("customer_id")
        .agg(
            F.sum("receivable").alias("receivable"),
            F.sum(unbilled_amount).alias("unbilled"),
        )
    )
    return (
        customers.select(F.col("id").alias("customer_id"), "credit_limit")
        .join(customer_totals, "customer_id", "left")
        .select(
            "customer_id",
            "credit_limit",
            *(_as_money(F.col(name), name) for name in ("receivable", "unbilled"))
        )
        .select("*", _as_money(F.col("receivable") + F.col("unbilled"), "exposure"))
        .withColumn("over_limit", F.col("exposure") > F.col("credit_limit"))
    )


def customer_credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's receivables and unbilled orders; see ``compute_credit_exposure``."""
    return compute_credit_exposure(
        *scan_tables(spark, data_dir, CUSTOMERS, SALES_ORDERS, INVOICES, PAYMENTS)
    )


def compute_days_to_cash(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the mean, median and 90th percentile of days from order to last payment, by order month.

    Includes only orders whose invoices are all fully paid. Percentiles are exact: they are computed from a
    histogram of whole days, whose size is independent of the number of orders.
    """
    is_fully_paid = (F.col("payment_count") > 0) & (F.col("balance") <= 0)
    paid_orders = (
        with_payment_totals(exclude_cancelled(invoices), payments)
        .groupBy("order_id")
        .agg(
            F.every(is_fully_paid).alias("is_collected"),
            F.max("last_paid_at").alias("last_paid_at"),
        )
        .filter("is_collected")
    )
    histogram = (
        exclude_cancelled(orders)
        .select(
            F.col("id").alias("order_id"), utc_date("order_date").alias("ordered_on")
        )
        .join(paid_orders, "order_id")
        .groupBy(
            F.trunc("ordered_on", "month").alias("order_month"),
            F.datediff(utc_date("last_paid_at"), "ordered_on").alias("days"),
        )
        .agg(F.count("*").alias("orders"))
    )
    month_window = Window.partitionBy("order_month")
    cumulative_histogram = histogram.withColumns(
        {
            "up_to": F.sum("orders").over(month_window.orderBy("days")),
            "in_month": F.sum("orders").over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("in_month") * percent, F.col("days"))
        )

    return cumulative_histogram.groupBy("order_month").agg(
        F.sum("orders").alias("order_count"),
        (F.sum(F.col("days") * F.col("orders")) / F.sum("orders")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def order_to_cash_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order-to-cash cycle times; see ``compute_days_to_cash``."""
    return compute_days_to_cash(
        *scan_tables(spark, data_dir, SALES_ORDERS, INVOICES, PAYMENTS)
    )
