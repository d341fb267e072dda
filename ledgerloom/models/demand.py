"""Weekly demand forecasts per product, and reorder levels that cover peak demand.

Most products have sales too sparse for their own time series. Volume is therefore estimated across all products,
each product's share from its long-run history, and demand variability from products with similar demand.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.facts import join_order_lines, exclude_cancelled
from ledgerloom.functions.dates import day_start_lit, utc_date
from ledgerloom.models.daily_orders import FORECAST_START
from ledgerloom.models.smoothing import decayed_count, decayed_sum
from ledgerloom.operators.joins import lookup_join
from ledgerloom.schema import PRODUCTS, SALES_ORDER_ITEMS, SALES_ORDERS
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import scan_tables

# Half-lives in weeks.
_SHARE_HALF_LIFE = 26
_VOLUME_HALF_LIFE = 4
_DEMAND_RATIO_HALF_LIFE = 13
# Prior weight, in order lines, that shrinks a product's units per line towards the global mean to damp bulk orders.
_PRIOR_LINES = 50
# Variability is pooled by demand class; this many classes span a doubling of demand.
_CLASSES_PER_DOUBLING = 2
# Demand ratios are grouped into log-scale bins about 2% wide.
_BINS_PER_LOG_UNIT = 50


def aggregate_weekly_demand(
    items: DataFrame, orders: DataFrame, start: date, weeks_ahead: int = 0
) -> DataFrame:
    """Aggregate net ``units`` and ``lines`` by product and ``week``, numbered from 0 at ``start`` (negative before)."""
    valid_orders = exclude_cancelled(orders).filter(
        F.col("order_date") < day_start_lit(start + timedelta(weeks=weeks_ahead))
    )
    week = F.floor(F.datediff(utc_date("order_date"), F.lit(start)) / 7).cast("int")
    order_lines = join_order_lines(items, valid_orders, week.alias("week"))
    return order_lines.groupBy("product_id", "week").agg(
        F.sum("quantity").alias("units"), F.count("*").alias("lines")
    )


def estimate_weekly_units(history: DataFrame) -> DataFrame:
    """Estimate each product's ``share`` of total units and its ``forecast_units`` at the recent weekly volume."""
    age = -1 - F.col("week")
    units = F.col("units")
    lines = F.col("lines")
    long_run_aggs = [
        decayed_sum(F.col(name), age, _SHARE_HALF_LIFE).alias(name)
        for name in ("units", "lines")
    ]
    totals = history.agg(
        *long_run_aggs,
        decayed_sum(units, age, _VOLUME_HALF_LIFE).alias("recent_units"),
        F.min("week").alias("first_week")
    ).first()
    share, volume = F.lit(0.0), 0.0
    if totals.lines and totals.units > 0:
        units_per_line = (units + _PRIOR_LINES * totals.units / totals.lines) / (
            lines + _PRIOR_LINES
        )
        share = F.greatest(lines * units_per_line / totals.units, F.lit(0.0))
        volume = max(totals.recent_units, 0.0) / decayed_count(
            -totals.first_week, _VOLUME_HALF_LIFE
        )
    product_totals = history.groupBy("product_id").agg(*long_run_aggs)
    return product_totals.select(
        "product_id", share.alias("share"), (share * volume).alias("forecast_units")
    )


def build_demand_forecast(
    products: DataFrame, items: DataFrame, orders: DataFrame, start: date, weeks: int
) -> DataFrame:
    """Return forecast and actual weekly demand for every product from ``start``, training only on earlier orders."""
    demand = materialize(aggregate_weekly_demand(items, orders, start, weeks))
    week = F.col("week")
    return (
        products.select(F.col("id").alias("product_id"))
        .join(estimate_weekly_units(demand.filter(week < 0)), "product_id", "left")
        .withColumn("week", F.explode(F.lit(list(range(weeks)))))
        .join(demand.filter(week >= 0), ["product_id", "week"], "left")
        .select(
            "product_id",
            F.date_add(F.lit(start), week * 7).alias("week_start"),
            F.zeroifnull("forecast_units").alias("forecast_units"),
            F.zeroifnull("units").alias("actual_units"),
        )
    )


def forecast_product_demand(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, weeks: int = 4
) -> DataFrame:
    """Forecast product demand for purchasing, four weeks ahead by default; see ``build_demand_forecast``."""
    return build_demand_forecast(
        *scan_tables(spark, data_dir, PRODUCTS, SALES_ORDER_ITEMS, SALES_ORDERS),
        start,
        weeks
    )


def compute_peak_factors(
    history: DataFrame, forecast: DataFrame, service_level: float
) -> DataFrame:
    """Return the forecast multiplier ``factor`` per ``demand_class``: the ``service_level`` quantile of demand ratios.

    A demand ratio is a product's weekly units divided by its expected share of that week's total. All historical
    weeks contribute, with time-decayed weights. Classes with no sales in nearly all weeks are omitted.
    """
    weighted_weeks = decayed_sum(F.lit(1), -1 - F.col("week"), _DEMAND_RATIO_HALF_LIFE)
    week_totals = (
        history.groupBy("week")
        .agg(F.sum("units").alias("week_units"))
        .filter(F.col("week_units") > 0)
    )
    week_count = week_totals.agg(weighted_weeks).scalar()
    class_sizes = forecast.groupBy("demand_class").agg(F.count("*").alias("products"))
    ratio_bin = F.ceil(
        F.log(F.col("units") / (F.col("share") * F.col("week_units")))
        * _BINS_PER_LOG_UNIT
    )
    histogram = (
        lookup_join(
            history.filter(F.col("units") > 0).join(forecast, "product_id"),
            week_totals,
            ["week"],
            "inner",
        )
        .groupBy("demand_class", ratio_bin.alias("step"))
        .agg(weighted_weeks.alias("weeks"))
    )
    descending_window = Window.partitionBy("demand_class").orderBy(F.desc("step"))
    return (
        histogram.withColumn("reaching", F.sum("weeks").over(descending_window))
        .join(class_sizes, "demand_class")
        .filter(
            F.col("reaching") > F.col("products") * week_count * (1 - service_level)
        )
        .groupBy("demand_class")
        .agg(F.exp(F.max("step") / _BINS_PER_LOG_UNIT).alias("factor"))
    )


def compute_reorder_levels(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    start: date,
    service_level: float,
) -> DataFrame:
    """Compute the stock each active product needs to cover a week of demand with probability ``service_level``."""
    history = materialize(aggregate_weekly_demand(items, orders, start))
    demand_class = F.floor(F.log2("forecast_units") * _CLASSES_PER_DOUBLING)
    forecast = materialize(
        estimate_weekly_units(history)
        .filter(F.col("forecast_units") > 0)
        .withColumn("demand_class", demand_class)
    )
    forecast_with_factors = lookup_join(
        forecast,
        compute_peak_factors(history, forecast, service_level),
        ["demand_class"],
    )
    suggested_level = F.zeroifnull(
        F.round(F.col("forecast_units") * F.col("factor")).cast("bigint")
    )
    return (
        products.filter("is_active")
        .withColumnRenamed("id", "product_id")
        .join(forecast_with_factors, "product_id", "left")
        .select("product_id", "reorder_level", suggested_level.alias("suggested_level"))
    )


def tune_reorder_levels(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    service_level: float = 0.95,
) -> DataFrame:
    """Estimate reorder levels from the orders before ``start``; see ``compute_reorder_levels``."""
    tables = scan_tables(spark, data_dir, PRODUCTS, SALES_ORDER_ITEMS, SALES_ORDERS)
    return compute_reorder_levels(*tables, start, service_level)
