"""Sales reports by day, category, product and customer cohort.

Amounts are summed across currencies without conversion, unless noted.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP, get_utc_date
from ledgerloom.facts import join_order_lines, exclude_cancelled
from ledgerloom.functions.dates import day_start_lit, utc_date, utc_month
from ledgerloom.functions.money import checked_cast, mean_amount
from ledgerloom.operators.calendar import fill_missing_days
from ledgerloom.operators.ranking import get_top_n_per_key
from ledgerloom.schema import HOME_CURRENCY, PRODUCTS, SALES_ORDER_ITEMS, SALES_ORDERS
from ledgerloom.sources.tables import scan_table, scan_tables

LOOKBACK_DAYS = 7
# Exactly 52 weeks, so year-over-year comparisons use the same weekday.
_YEAR_IN_DAYS = 364


def filter_orders_in_lookback(
    orders: DataFrame, clock: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return non-cancelled orders since midnight UTC ``days`` days before ``clock``, with no upper bound."""
    return exclude_cancelled(orders).filter(
        F.col("order_date") >= day_start_lit(get_utc_date(clock) - timedelta(days=days))
    )


def recent_orders(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACT_TIMESTAMP
) -> DataFrame:
    """List the orders that a summary refresh at ``clock`` would aggregate."""
    return filter_orders_in_lookback(scan_table(spark, data_dir, SALES_ORDERS), clock)


def aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    """Compute count, revenue and average value of non-cancelled orders by UTC day. Supports streaming input.

    Fails if a day's revenue overflows the summary table's decimal type.
    """
    orders_by_day = exclude_cancelled(orders).groupBy(
        utc_date("order_date").alias("summary_date")
    )
    order_count = F.col("total_orders")
    revenue = F.col("revenue")
    return orders_by_day.agg(
        F.count("*").alias("total_orders"), F.sum("total_amount").alias("revenue")
    ).select(
        "summary_date",
        order_count,
        checked_cast(revenue, "decimal(16,2)", "total_revenue"),
        mean_amount(revenue, order_count)
        .cast("decimal(16,2)")
        .alias("avg_order_value"),
    )


def recent_daily_sales(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACT_TIMESTAMP
) -> DataFrame:
    """Preview the daily rows that a summary refresh at ``clock`` would produce, without writing them."""
    return aggregate_daily_sales(recent_orders(spark, data_dir, clock))


def compute_sales_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue with rolling 7-day, month-to-date and prior-year metrics.

    Covers every day from the first order to the last.
    """
    orders_by_day = exclude_cancelled(orders).groupBy(
        utc_date("order_date").alias("sales_date")
    )
    daily_sales = orders_by_day.agg(
        F.count("*").alias("total_orders"), F.sum("total_amount").alias("revenue")
    )
    date_window = Window.orderBy("sales_date")
    metrics = {
        "revenue_7d": F.sum("revenue").over(date_window.rowsBetween(-6, 0)),
        "revenue_month_to_date": F.sum("revenue").over(
            date_window.partitionBy(F.trunc("sales_date", "month"))
        ),
        "revenue_year_before": F.zeroifnull(
            F.lag("revenue", _YEAR_IN_DAYS).over(date_window)
        ),
    }
    gap_filled_sales = fill_missing_days(daily_sales, "sales_date")
    return gap_filled_sales.withColumns(
        {name: metric.cast("decimal(24,2)") for name, metric in metrics.items()}
    )


def rolling_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue with missing dates filled in; see ``compute_sales_trend``."""
    return compute_sales_trend(scan_table(spark, data_dir, SALES_ORDERS))


def compute_margin_rollup(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate units, revenue and gross margin by category and month, with subtotals and a grand total.

    Costs are in the home currency, so orders in other currencies are excluded. ``grain`` identifies each
    row's aggregation level.
    """
    home_currency_orders = exclude_cancelled(orders).filter(
        F.col("currency") == HOME_CURRENCY
    )
    product_sales = (
        join_order_lines(
            items, home_currency_orders, utc_month("order_date").alias("order_month")
        )
        .groupBy("product_id", "order_month")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        )
        .join(
            products.select(
                F.col("id").alias("product_id"), "category_id", "cost_price"
            ),
            "product_id",
        )
    )
    grain_labels = F.lit(["category_month", "category", "month", "total"])
    rollup = product_sales.cube("category_id", "order_month").agg(
        F.get(grain_labels, F.grouping_id().cast("int")).alias("grain"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(34,2)").alias("revenue"),
        F.sum(F.col("revenue") - F.col("units") * F.col("cost_price"))
        .cast("decimal(34,2)")
        .alias("margin"),
    )
    return rollup.select(
        "grain", "category_id", "order_month", "units", "revenue", "margin"
    )


def category_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report home-currency revenue and margin with subtotals; see ``compute_margin_rollup``."""
    return compute_margin_rollup(
        *scan_tables(spark, data_dir, SALES_ORDER_ITEMS, SALES_ORDERS, PRODUCTS)
    )


def rank_best_sellers_by_category(
    items: DataFrame, orders: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the top products per month and category by units sold, net of returns. Ties break by lowest id."""
    order_quantities = items.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("quantity")
    )
    product_sales = (
        join_order_lines(
            order_quantities,
            exclude_cancelled(orders),
            utc_month("order_date").alias("order_month"),
        )
        .groupBy("order_month", "product_id")
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("order_count"))
        .filter(F.col("units") > 0)
        .join(
            products.select(F.col("id").alias("product_id"), "category_id"),
            "product_id",
        )
    )
    top_products = get_top_n_per_key(
        product_sales,
        ["order_month", "category_id"],
        [F.desc("units"), "product_id"],
        top_n,
    )
    return top_products.select(
        "order_month", "category_id", "place", "product_id", "units", "order_count"
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Report each category's best sellers by month; see ``rank_best_sellers_by_category``."""
    return rank_best_sellers_by_category(
        *scan_tables(spark, data_dir, SALES_ORDER_ITEMS, SALES_ORDERS, PRODUCTS), top_n
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and revenue for each cohort, defined by first-order month.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    orders_by_customer_month = exclude_cancelled(orders).groupBy(
        "customer_id", utc_month("order_date").alias("month")
    )
    monthly_activity = orders_by_customer_month.agg(
        F.sum("total_amount").alias("revenue")
    )
    cohorts = (
        monthly_activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention by first-order month; see ``compute_cohort_retention``."""
    return compute_cohort_retention(scan_table(spark, data_dir, SALES_ORDERS))
