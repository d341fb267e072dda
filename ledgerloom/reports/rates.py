"""Exchange rate reports: latest rates, point-in-time rates, anomalies, and order and invoice conversion.

Quotes are ordered by ``fetched_at``, with id as the tiebreaker: the higher id is treated as newer.
"""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP, to_utc
from ledgerloom.facts import get_open_invoices
from ledgerloom.functions.dates import is_within_gap, timestamp_lit, to_micros, utc_date
from ledgerloom.functions.money import multiply_by_rate
from ledgerloom.operators.changes import union_by_name
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import as_of_join, with_preceding_aggregates
from ledgerloom.operators.ranking import get_latest_per_key
from ledgerloom.schema import (
    EXCHANGE_RATES,
    HOME_CURRENCY,
    INVOICES,
    PAYMENTS,
    SALES_ORDERS,
)
from ledgerloom.sources.tables import scan_table, scan_tables

CURRENCY_PAIR_KEY = ["base_currency", "quote_currency"]
QUOTE_ORDER = ["fetched_at", "id"]

# Maximum relative change per run of the rate job, and the tolerance for rounding to six decimal places.
MAX_RATE_CHANGE = Decimal("0.005")
_ROUNDING_TOLERANCE = Decimal("0.0000005")
_HOUR = timedelta(hours=1)


def latest_rates(rates: DataFrame) -> DataFrame:
    """Return the latest quote for each currency pair, regardless of age. Supports streaming input."""
    return get_latest_per_key(rates, CURRENCY_PAIR_KEY, QUOTE_ORDER)


def latest_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current rate for each currency pair."""
    return latest_rates(scan_table(spark, data_dir, EXCHANGE_RATES))


def find_rate_jumps(rates: DataFrame) -> DataFrame:
    """Return quotes whose change from the previous quote exceeds the rate job's limit.

    A spike is reported twice: once for the jump and once for the reversal.
    """
    rate = F.col("rate")
    previous_rate = F.col("previous_rate")
    return (
        with_preceding_aggregates(
            rates,
            CURRENCY_PAIR_KEY,
            QUOTE_ORDER,
            last={"previous_id": F.col("id"), "previous_rate": rate},
        )
        .filter(
            F.abs(rate - previous_rate)
            > F.abs(previous_rate) * MAX_RATE_CHANGE + _ROUNDING_TOLERANCE
        )
        .select(
            "id",
            *CURRENCY_PAIR_KEY,
            "fetched_at",
            "rate",
            "previous_id",
            "previous_rate",
        )
    )


def rate_jump_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quotes that changed by more than 0.5%; see ``find_rate_jumps``."""
    return find_rate_jumps(scan_table(spark, data_dir, EXCHANGE_RATES))


def resample_rates_hourly(rates: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Forward-fill each pair's quotes onto an hourly grid covering ``start`` and the following ``hours``.

    ``stale`` flags grid times with no quote in the preceding hour. The history is first deduplicated to one
    quote per pair and grid time, so downstream cost is independent of quote frequency.
    """
    start_micros = F.unix_micros(timestamp_lit(start))
    hour_offset = F.ceil(
        (F.unix_micros("fetched_at") - start_micros) / to_micros(_HOUR)
    )
    # Quotes after the grid ends go to an overflow slot: they fill no hours, but keep their pair in the output.
    bucketed_rates = rates.withColumn(
        "slot", F.least(F.greatest(hour_offset, F.lit(0)), F.lit(hours + 1))
    )
    slot_window = Window.partitionBy(*CURRENCY_PAIR_KEY).orderBy("slot")
    intervals = get_latest_per_key(
        bucketed_rates, [*CURRENCY_PAIR_KEY, "slot"], QUOTE_ORDER
    ).withColumns(
        {
            "first": F.when(F.lag("slot").over(slot_window).isNull(), 0).otherwise(
                F.col("slot")
            ),
            "last": F.lead("slot", default=hours + 1).over(slot_window) - 1,
        }
    )
    has_quote = F.col("hour") >= F.col("slot")
    grid = (
        intervals.filter(F.col("first") <= F.col("last"))
        .withColumn("hour", F.explode(F.sequence("first", "last")))
        .select(
            *CURRENCY_PAIR_KEY,
            F.timestamp_micros(start_micros + F.col("hour") * to_micros(_HOUR)).alias(
                "at_time"
            ),
            *(
                F.when(has_quote, F.col(name)).alias(name)
                for name in ("rate", "fetched_at")
            ),
        )
    )
    return grid.withColumn("stale", ~is_within_gap("fetched_at", "at_time", _HOUR))


def hourly_rate_grid(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXTRACT_TIMESTAMP,
    days: int = 30,
) -> DataFrame:
    """Report the effective rates at each full hour of the last ``days`` days; see ``resample_rates_hourly``."""
    end = to_utc(clock).replace(minute=0, second=0, microsecond=0)
    return resample_rates_hourly(
        scan_table(spark, data_dir, EXCHANGE_RATES),
        end - timedelta(days=days),
        days * 24,
    )


def get_home_currency_quotes(rates: DataFrame) -> DataFrame:
    """Return direct quotes from each ``currency`` to the home currency, keeping only positive rates."""
    valid_quotes = rates.filter(
        (F.col("quote_currency") == HOME_CURRENCY) & (F.col("rate") > 0)
    )
    return valid_quotes.select(
        F.col("base_currency").alias("currency"),
        F.col("id").alias("rate_id"),
        "rate",
        "fetched_at",
    )


def convert_orders_to_home_currency(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each order at the latest quote as of its order date. The amount is null if no quote exists."""
    order_amounts = orders.select(
        F.col("id").alias("order_id"), "currency", "total_amount", "order_date"
    )
    is_home_currency = F.col("currency") == HOME_CURRENCY
    quotes = get_home_currency_quotes(rates)
    foreign_orders = as_of_join(
        order_amounts.filter(~is_home_currency),
        quotes,
        ["currency"],
        "order_date",
        "fetched_at",
        "rate_id",
    )
    domestic_orders = order_amounts.filter(is_home_currency).withColumn(
        "rate", F.lit(1).cast("decimal(18,6)")
    )
    converted_amount = F.round(F.col("total_amount") * F.col("rate"), 2).cast(
        "decimal(28,2)"
    )
    orders_with_rates = union_by_name(foreign_orders, domestic_orders)
    return orders_with_rates.select(
        "order_id",
        "currency",
        "total_amount",
        "rate_id",
        "rate",
        converted_amount.alias("amount_thb"),
    )


def convert_orders_to_thb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all orders in the home currency at order-time rates; see ``convert_orders_to_home_currency``."""
    return convert_orders_to_home_currency(
        *scan_tables(spark, data_dir, SALES_ORDERS, EXCHANGE_RATES)
    )


def compute_unrealised_gains(
    invoices: DataFrame, orders: DataFrame, payments: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the FX gain or loss on each open foreign invoice balance against its issue date's closing rate."""
    quotes = get_home_currency_quotes(rates).withColumn("day", utc_date("fetched_at"))
    closing_rates = get_latest_per_key(
        quotes, ["currency", "day"], ["fetched_at", "rate_id"]
    ).withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("currency").orderBy("day"))
    )
    effective_dates = F.sequence(
        "day", F.coalesce(F.date_sub("next_day", 1), F.col("day"))
    )
    booked_rates = closing_rates.select(
        "currency",
        F.explode(effective_dates).alias("booked_on"),
        F.col("rate").alias("booked_rate"),
    )
    current_rates = closing_rates.filter(F.col("next_day").isNull()).select(
        "currency",
        F.col("day").alias("last_quoted"),
        F.col("rate").alias("current_rate"),
    )

    foreign_orders = orders.filter(F.col("currency") != HOME_CURRENCY).select(
        F.col("id").alias("order_id"), "currency"
    )
    foreign_invoices = lookup_join(
        get_open_invoices(invoices, payments).join(foreign_orders, "order_id"),
        current_rates,
        ["currency"],
    )
    with_booking_date = foreign_invoices.withColumn(
        "booked_on", F.least("issue_date", "last_quoted")
    )
    gain = multiply_by_rate(
        F.col("balance"), F.col("current_rate") - F.col("booked_rate")
    ).cast("decimal(30,2)")
    return lookup_join(
        with_booking_date, booked_rates, ["currency", "booked_on"]
    ).select(
        F.col("id").alias("invoice_id"),
        "currency",
        "balance",
        "booked_rate",
        "current_rate",
        gain.alias("gain_thb"),
    )


def revalue_open_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report FX gains and losses on open foreign-currency invoices; see ``compute_unrealised_gains``."""
    return compute_unrealised_gains(
        *scan_tables(spark, data_dir, INVOICES, SALES_ORDERS, PAYMENTS, EXCHANGE_RATES)
    )
