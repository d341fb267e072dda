"""Cost of goods sold and supplier price variance reports. All amounts are in the home currency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.facts import join_order_lines
from ledgerloom.functions.dates import utc_month
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import as_of_join, with_preceding_aggregates
from ledgerloom.schema import (
    BOOKED_PURCHASE_ITEMS,
    BOOKED_PURCHASE_ORDERS,
    PRODUCTS,
    PURCHASE_BOOK,
    SALES_ORDER_ITEMS,
    SALES_ORDERS,
)
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import scan_tables

_FIFO_ORDER = ["order_date", "order_id", "id"]


def compute_fifo_costs(sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute each sales line's FIFO cost: a product's nth unit sold takes the cost of its nth unit received.

    Units sold in excess of receipts are not costed. A line's cost is the difference in cumulative cost between its
    endpoints, so it needs two lookups however many receipts it spans, and skewed products spread across many tasks.
    """
    quantity = F.col("quantity")
    totals = {
        "units_before": quantity,
        "cost_before": quantity * F.col("unit_cost"),
        "receipts_before": F.lit(1),
    }
    cost_layers = with_preceding_aggregates(
        materialize(receipts), ["product_id"], _FIFO_ORDER, total=totals
    )
    cost_layers = cost_layers.select(
        "product_id", *totals, quantity.alias("units"), "unit_cost"
    )
    cumulative_sales = with_preceding_aggregates(
        materialize(sales), ["product_id"], _FIFO_ORDER, total={"sold_before": quantity}
    )
    line_columns = ["id", "order_id", "product_id", "quantity"]
    endpoints = cumulative_sales.selectExpr(
        *line_columns,
        "stack(2, 0, sold_before, 1, sold_before + quantity - 1) AS (is_end, unit)"
    )
    matched = as_of_join(
        materialize(endpoints),
        materialize(cost_layers),
        ["product_id"],
        "unit",
        "units_before",
        "units_before",
    )

    consumed_units = F.least(
        F.col("unit") + F.col("is_end") - F.col("units_before"), "units"
    ).cast("int")

    def diff_endpoints(value: Column) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("is_end") == 1, value).otherwise(-value))
        )

    costed_quantity = diff_endpoints(F.col("units_before") + consumed_units)
    costs = matched.groupBy(*line_columns).agg(
        costed_quantity.cast("int").alias("costed_quantity"),
        diff_endpoints(F.col("cost_before") + consumed_units * F.col("unit_cost"))
        .cast("decimal(34,2)")
        .alias("cost_thb"),
        F.when(costed_quantity > 0, diff_endpoints(F.col("receipts_before")) + 1)
        .otherwise(0)
        .alias("receipt_lines"),
    )
    return costs.withColumnRenamed("id", "item_id")


def fifo_cost_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost of each shipped or completed line, based on received purchases; see ``compute_fifo_costs``."""
    items, orders, purchase_items, purchase_orders = scan_tables(
        spark,
        data_dir,
        SALES_ORDER_ITEMS,
        SALES_ORDERS,
        BOOKED_PURCHASE_ITEMS,
        BOOKED_PURCHASE_ORDERS,
    )
    sales = join_order_lines(
        items, orders.filter(F.col("status").isin("shipped", "completed")), "order_date"
    )
    receipts = _get_purchase_lines(
        purchase_items, purchase_orders, ["received"], "order_date"
    )
    return compute_fifo_costs(
        sales.filter(F.col("quantity") > 0).drop("unit_price"), receipts
    )


def compute_price_variances(
    suppliers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each supplier's monthly spend and its variance from standard cost and that month's lowest prices.

    Includes sent and received orders, excluding returns, zero-cost lines and lines with unknown products.
    """
    month = utc_month("order_date").alias("order_month")
    product_month_key = ["product_id", "order_month"]
    lines = _get_purchase_lines(
        items.filter(F.col("unit_cost") > 0),
        orders,
        ["sent", "received"],
        "supplier_id",
        month,
    )
    lowest_costs = lines.groupBy(*product_month_key).agg(
        F.min("unit_cost").alias("best_cost")
    )
    standard_costs = products.select(F.col("id").alias("product_id"), "cost_price")

    def sum_spend_above(baseline_price: Column | int) -> Column:
        return F.sum(F.col("quantity") * (F.col("unit_cost") - baseline_price)).cast(
            "decimal(34,2)"
        )

    metrics = {
        "order_count": F.count_distinct("order_id"),
        "spend": sum_spend_above(0),
        "over_standard": sum_spend_above(F.col("cost_price")),
        "over_best": sum_spend_above(F.col("best_cost")),
    }
    return (
        lookup_join(
            lookup_join(lines, standard_costs, ["product_id"], "inner"),
            lowest_costs,
            product_month_key,
        )
        .groupBy("supplier_id", "order_month")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(
            suppliers.selectExpr("id AS supplier_id", "name AS supplier_name"),
            "supplier_id",
            "left",
        )
        .select("supplier_id", "order_month", "supplier_name", *metrics)
    )


def supplier_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's variance from standard cost and the lowest price; see ``compute_price_variances``."""
    return compute_price_variances(
        *scan_tables(spark, data_dir, *PURCHASE_BOOK, PRODUCTS)
    )


def _get_purchase_lines(
    items: DataFrame, orders: DataFrame, statuses: list[str], *columns: Column | str
) -> DataFrame:
    purchase_items = items.filter(F.col("quantity") > 0).withColumnRenamed(
        "po_id", "order_id"
    )
    return join_order_lines(
        purchase_items, orders.filter(F.col("status").isin(statuses)), *columns
    )
