"""Market basket analysis for product bundling and joint replenishment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.facts import join_order_lines, exclude_cancelled
from ledgerloom.operators.itemsets import mine_frequent_itemsets
from ledgerloom.schema import SALES_ORDER_ITEMS, SALES_ORDERS
from ledgerloom.sources.tables import scan_tables


def mine_product_itemsets(
    items: DataFrame, orders: DataFrame, min_orders: int
) -> DataFrame:
    """Return all itemsets of two or more products found in at least ``min_orders`` orders, excluding returns."""
    purchases = (
        items.filter(F.col("quantity") > 0).select("order_id", "product_id").distinct()
    )
    return mine_frequent_itemsets(
        join_order_lines(purchases, exclude_cancelled(orders)).toDF("basket", "item"),
        min_orders,
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("support").alias("order_count"),
    )


def find_frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 20
) -> DataFrame:
    """Find sets of products that are frequently ordered together; see ``mine_product_itemsets``."""
    return mine_product_itemsets(
        *scan_tables(spark, data_dir, SALES_ORDER_ITEMS, SALES_ORDERS), min_orders
    )
