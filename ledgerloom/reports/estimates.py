"""Approximate distinct counts, quantiles and heavy hitters using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.facts import exclude_cancelled
from ledgerloom.functions.dates import utc_date, utc_month
from ledgerloom.schema import SALES_ORDER_ITEMS, SALES_ORDERS
from ledgerloom.sources.tables import scan_table

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
_TRAILING_DAYS = 30
# This KLL sketch size keeps the normalized rank error below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters keep the count error below 0.025% of all order lines.
_MAX_TRACKED_PRODUCTS = 12_000
# Halfway between the 0.1% share that must be reported and the 0.05% share that must not.
_BEST_SELLER_SHARE = 0.00075
# Each scan task builds a partial sketch per group. These are merged in this many buckets before one final merge.
_MERGE_BUCKETS = 1_024


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("merger", F.spark_partition_id() % _MERGE_BUCKETS)


def active_customers(orders: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct customer counts for each day with orders."""
    daily_sketches = (
        _with_merge_bucket(exclude_cancelled(orders))
        .groupBy(utc_date("order_date").alias("day"), "merger")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("customers"),
        )
        .groupBy("day")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_union_agg("customers").alias("customers"),
        )
    )
    is_same_day = F.col("day") == F.col("sales_date")
    return (
        daily_sketches.withColumn(
            "sales_date",
            F.explode(F.sequence("day", F.date_add("day", _TRAILING_DAYS - 1))),
        )
        .groupBy("sales_date")
        .agg(
            F.max(F.when(is_same_day, F.col("orders"))).alias("total_orders"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("customers"))).alias(
                "customers_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_30d"),
        )
        .filter(F.col("total_orders").isNotNull())
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate daily and trailing 30-day active customers; see ``active_customers``."""
    return active_customers(scan_table(spark, data_dir, SALES_ORDERS))


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate median and tail order values by month and currency. Results are observed amounts, not interpolated."""
    cents = (F.col("total_amount") * 100).cast("bigint")
    ranks = F.lit(list(_QUANTILES.values()))
    monthly_quantiles = (
        _with_merge_bucket(exclude_cancelled(orders))
        .groupBy(utc_month("order_date").alias("order_month"), "currency", "merger")
        .agg(
            F.count("*").alias("orders"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("order_month", "currency")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.kll_sketch_get_quantile_bigint(
                F.kll_merge_agg_bigint("sketch"), ranks
            ).alias("cents"),
        )
    )
    quantile_columns = {
        name: (F.col("cents")[index].cast("decimal(14,0)") / 100).cast("decimal(14,2)")
        for index, name in enumerate(_QUANTILES)
    }
    return monthly_quantiles.withColumns(quantile_columns).drop("cents")


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate distribution of order values; see ``estimate_order_value_quantiles``."""
    return estimate_order_value_quantiles(scan_table(spark, data_dir, SALES_ORDERS))


def find_heavy_hitter_products(items: DataFrame) -> DataFrame:
    """Return estimated counts for every product on at least 0.1% of order lines, and for none below 0.05%."""
    sketch = F.expr(f"approx_top_k_accumulate(product_id, {_MAX_TRACKED_PRODUCTS})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_PRODUCTS}), {_MAX_TRACKED_PRODUCTS})"
    )
    return (
        _with_merge_bucket(items)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("leaders"), F.sum("lines").alias("total_lines"))
        .select(
            F.inline("leaders").alias("product_id", "estimated_lines"), "total_lines"
        )
        .filter(F.col("estimated_lines") >= F.col("total_lines") * _BEST_SELLER_SHARE)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequently ordered products; see ``find_heavy_hitter_products``."""
    return find_heavy_hitter_products(scan_table(spark, data_dir, SALES_ORDER_ITEMS))
