"""Inventory reports: ABC classification, valuation, days of cover, allocation and replenishment."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP, get_utc_date
from ledgerloom.facts import (
    join_order_lines,
    exclude_cancelled,
    sum_quantity_by_product,
)
from ledgerloom.functions.dates import day_start_lit
from ledgerloom.ingest.records import parse_valid_rows
from ledgerloom.operators.changes import union_by_name
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import with_preceding_aggregates
from ledgerloom.schema import (
    INBOUND_RECORDS,
    INVENTORY,
    PRODUCTS,
    PURCHASE_ORDER_ITEMS,
    PURCHASE_ORDERS,
    SALES_ORDER_ITEMS,
    SALES_ORDERS,
)
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import scan_tables

_COVER_DAYS = 28
# Upper thresholds for classes A and B, as a cumulative percentage of total usage value.
_CLASS_A_PERCENT = 80
_CLASS_B_PERCENT = 95


def _with_units(products: DataFrame, **quantity_dfs: DataFrame) -> DataFrame:
    """Add a column per keyword argument with its total quantity by ``product_id``, defaulting to 0."""
    result = products.withColumnRenamed("id", "product_id")
    for name, quantity_df in quantity_dfs.items():
        result = result.join(
            sum_quantity_by_product(quantity_df, name), "product_id", "left"
        )
    return result.fillna(0, list(quantity_dfs))


def _filter_confirmed(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("status") == "confirmed")


def assign_abc_classes(
    products: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Rank all products by cost of sales and classify each by the cumulative share of higher-ranked products."""
    cost_of_sales = F.greatest(F.col("cost_price") * F.col("sold"), F.lit(0)).cast(
        "decimal(34,2)"
    )
    product_sales = _with_units(
        products, sold=join_order_lines(items, exclude_cancelled(orders))
    )
    product_usage = materialize(
        product_sales.select("product_id", cost_of_sales.alias("usage_value"))
    )
    usage_value = F.col("usage_value")
    preceding_value = F.col("value_ahead").cast("decimal(34,2)")
    ranked = with_preceding_aggregates(
        product_usage.withColumn("descending", -usage_value),
        keys=[],
        order=["descending", "product_id"],
        total={"products_ahead": F.lit(1), "value_ahead": usage_value},
    ).withColumn(
        "total", product_usage.agg(F.sum(usage_value).cast("decimal(34,2)")).scalar()
    )
    abc_class = (
        F.when(preceding_value * 100 < F.col("total") * _CLASS_A_PERCENT, "A")
        .when(preceding_value * 100 < F.col("total") * _CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        usage_value,
        (F.col("products_ahead") + 1).alias("place"),
        (preceding_value + usage_value).cast("decimal(34,2)").alias("cumulative_value"),
        abc_class.alias("abc_class"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's ABC class for inventory control; see ``assign_abc_classes``."""
    return assign_abc_classes(
        *scan_tables(spark, data_dir, PRODUCTS, SALES_ORDER_ITEMS, SALES_ORDERS)
    )


def days_of_cover(
    products: DataFrame,
    inventory: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Compute each product's stock value at cost and days of cover, using the 28 days of sales before ``as_of_date``."""
    order_date = F.col("order_date")
    is_recent = (
        order_date >= day_start_lit(as_of_date - timedelta(days=_COVER_DAYS))
    ) & (order_date < day_start_lit(as_of_date))
    stock = _with_units(
        products,
        on_hand=inventory,
        units_28d=join_order_lines(items, exclude_cancelled(orders).filter(is_recent)),
    )
    on_hand = F.col("on_hand")
    units_sold = F.col("units_28d")
    return stock.select(
        "product_id",
        on_hand,
        (on_hand * F.col("cost_price")).cast("decimal(34,2)").alias("stock_value"),
        units_sold,
        F.when(
            units_sold > 0, F.greatest(on_hand, F.lit(0)) * _COVER_DAYS / units_sold
        ).alias("days_of_cover"),
    )


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACT_TIMESTAMP
) -> DataFrame:
    """Report each product's stock value and days of cover; see ``days_of_cover``."""
    tables = scan_tables(
        spark, data_dir, PRODUCTS, INVENTORY, SALES_ORDER_ITEMS, SALES_ORDERS
    )
    return days_of_cover(*tables, get_utc_date(clock))


def allocate_stock(
    items: DataFrame, orders: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Allocate each product's stock across all warehouses to confirmed order lines, oldest order first.

    The opening stock is a row with a null date, so it sorts first, and each order line is a negative
    movement. The stock available to a line is therefore the running sum of the preceding movements.
    """
    quantity = F.col("quantity")
    demand_lines = join_order_lines(
        items.filter(quantity > 0), _filter_confirmed(orders), "order_date"
    ).select(
        "product_id",
        "order_date",
        "order_id",
        F.col("id").alias("item_id"),
        quantity,
        (-quantity).alias("movement"),
    )
    movements = materialize(
        union_by_name(sum_quantity_by_product(inventory, "movement"), demand_lines)
    )
    running_stock = with_preceding_aggregates(
        movements,
        ["product_id"],
        ["order_date", "order_id", "item_id"],
        total={"left": F.col("movement")},
    )
    allocated = F.least(quantity, F.greatest("left", F.lit(0))).cast("int")
    return running_stock.filter(F.col("item_id").isNotNull()).select(
        "item_id",
        "order_id",
        "product_id",
        quantity,
        allocated.alias("allocated"),
        (quantity - allocated).alias("backordered"),
    )


def allocate_stock_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-come, first-served allocations and backorders; see ``allocate_stock``."""
    return allocate_stock(
        *scan_tables(spark, data_dir, SALES_ORDER_ITEMS, SALES_ORDERS, INVENTORY)
    )


def build_purchase_proposals(
    products: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    purchase_orders: DataFrame,
    purchase_items: DataFrame,
) -> DataFrame:
    """Compute the minimum quantity that raises each active product's projected stock above its reorder level.

    Projected stock is stock on hand, plus ``sent`` purchase orders, minus confirmed sales orders.
    """
    sent_po_ids = (
        purchase_orders.filter(F.col("status") == "sent")
        .select(F.col("id").alias("po_id"))
        .distinct()
    )
    po_quantities = purchase_items.groupBy("po_id", "product_id").agg(
        F.sum("quantity").alias("quantity")
    )
    stock = _with_units(
        products.filter("is_active"),
        on_hand=inventory,
        committed=join_order_lines(items, _filter_confirmed(orders)),
        on_order=lookup_join(po_quantities, sent_po_ids, ["po_id"], "semi"),
    )
    projected_stock = F.col("on_hand") + F.col("on_order") - F.col("committed")
    reorder_level = F.col("reorder_level")
    return stock.filter(projected_stock <= reorder_level).select(
        "product_id",
        reorder_level,
        "on_hand",
        "committed",
        "on_order",
        projected_stock.alias("projected"),
        (reorder_level - projected_stock + 1).alias("order_quantity"),
    )


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quantities to reorder; see ``build_purchase_proposals``.

    Open purchase orders are read from the valid inbound insert records.
    """
    *tables, inbound_records = scan_tables(
        spark,
        data_dir,
        PRODUCTS,
        INVENTORY,
        SALES_ORDERS,
        SALES_ORDER_ITEMS,
        INBOUND_RECORDS,
    )
    purchase_orders = parse_valid_rows(inbound_records, PURCHASE_ORDERS, "insert")
    return build_purchase_proposals(
        *tables,
        purchase_orders,
        parse_valid_rows(inbound_records, PURCHASE_ORDER_ITEMS, "insert").distinct()
    )
