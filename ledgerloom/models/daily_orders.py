"""Daily order count forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.facts import exclude_cancelled
from ledgerloom.functions.dates import utc_date
from ledgerloom.models.smoothing import decayed_sum
from ledgerloom.operators.calendar import fill_missing_days
from ledgerloom.schema import SALES_ORDERS
from ledgerloom.sources.tables import scan_table

# Hold out the last four full weeks of the extract so forecasts can be compared with actuals.
FORECAST_START = date(2025, 6, 2)
# Half-lives in days. Weekly seasonality changes slowly, while the overall level changes quickly.
_SEASONALITY_HALF_LIFE = 180
_LEVEL_HALF_LIFE = 14


def forecast_orders_by_weekday(daily_counts: DataFrame, start: date) -> DataFrame:
    """Return ``forecast_orders`` per ``weekday``: its long-run mean, scaled to the level just before ``start``."""
    history = fill_missing_days(
        daily_counts, "sales_date", through=start - timedelta(days=1)
    )
    age = F.datediff(F.lit(start), "sales_date") - 1
    orders = F.col("orders")
    one = F.lit(1)
    weekday_stats = history.groupBy(F.weekday("sales_date").alias("weekday")).agg(
        (
            decayed_sum(orders, age, _SEASONALITY_HALF_LIFE)
            / decayed_sum(one, age, _SEASONALITY_HALF_LIFE)
        ).alias("usual"),
        decayed_sum(orders, age, _LEVEL_HALF_LIFE).alias("recent_orders"),
        decayed_sum(one, age, _LEVEL_HALF_LIFE).alias("recent_days"),
    )
    window = Window.orderBy("weekday").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level = F.try_divide(
        F.sum("recent_orders").over(window),
        F.sum(F.col("usual") * F.col("recent_days")).over(window),
    )
    return weekday_stats.select(
        "weekday", (F.col("usual") * level).alias("forecast_orders")
    )


def build_daily_order_forecast(orders: DataFrame, start: date, days: int) -> DataFrame:
    """Return forecast and actual order counts for ``days`` days from ``start``, training only on earlier days."""
    daily_counts = (
        exclude_cancelled(orders)
        .groupBy(utc_date("order_date").alias("sales_date"))
        .agg(F.count("*").alias("orders"))
    )
    horizon = orders.sparkSession.range(days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("sales_date")
    )
    return (
        horizon.join(
            forecast_orders_by_weekday(daily_counts, start),
            F.weekday("sales_date") == F.col("weekday"),
            "left",
        )
        .join(daily_counts, "sales_date", "left")
        .select(
            "sales_date",
            F.zeroifnull("forecast_orders").alias("forecast_orders"),
            F.zeroifnull("orders").alias("actual_orders"),
        )
    )


def forecast_daily_sales(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Forecast daily order counts, for four weeks by default; see ``build_daily_order_forecast``."""
    return build_daily_order_forecast(
        scan_table(spark, data_dir, SALES_ORDERS), start, days
    )
