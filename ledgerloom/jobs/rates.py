"""Generate new exchange rates and archive daily aggregates before retention deletes the quotes."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP
from ledgerloom.functions.dates import timestamp_lit, utc_date
from ledgerloom.functions.money import checked_cast
from ledgerloom.jobs.runner import Job, run_job
from ledgerloom.operators.changes import upsert
from ledgerloom.reports.rates import MAX_RATE_CHANGE, CURRENCY_PAIR_KEY, latest_rates
from ledgerloom.schema import EXCHANGE_RATES, plain_table
from ledgerloom.sources.extract import create_empty_df
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import Transaction

DAILY_RATES = plain_table(
    "daily_rates",
    base_currency="string",
    quote_currency="string",
    rate_date="date",
    open_rate="decimal(18,6)",
    high_rate="decimal(18,6)",
    low_rate="decimal(18,6)",
    close_rate="decimal(18,6)",
    quote_count="bigint",
)

_CHANGE_RESOLUTION = Decimal("0.00000001")


def deterministic_rate_change(clock: datetime) -> Column:
    """Return a relative change, uniform within +/- ``MAX_RATE_CHANGE`` and seeded by currency pair and ``clock``."""
    max_steps = int(MAX_RATE_CHANGE / _CHANGE_RESOLUTION)
    sampled_steps = (
        F.pmod(
            F.xxhash64(*CURRENCY_PAIR_KEY, timestamp_lit(clock)),
            F.lit(2 * max_steps + 1),
        )
        - max_steps
    )
    return sampled_steps * F.lit(_CHANGE_RESOLUTION)


def generate_next_rates(
    rates: DataFrame, clock: datetime, change: Column | None = None
) -> DataFrame:
    """Generate one quote per currency pair at ``clock``: the latest rate times ``1 + change``, to six decimals.

    ``change`` may reference columns of the latest quote and is rounded to twelve decimal places.
    """
    change = deterministic_rate_change(clock) if change is None else change
    factor = change.cast("decimal(18,12)") + F.lit(Decimal(1))
    return latest_rates(rates).select(
        *CURRENCY_PAIR_KEY,
        checked_cast(F.round(F.col("rate") * factor, 6), "decimal(18,6)", "rate"),
        timestamp_lit(clock).alias("fetched_at"),
        F.col("id").alias("previous_id"),
        F.col("rate").alias("previous_rate"),
    )


def _append_next_rates(
    transaction: Transaction, clock: datetime, change: Column | None = None
) -> DataFrame:
    quotes = generate_next_rates(transaction.read(EXCHANGE_RATES), clock, change)
    return transaction.append(
        EXCHANGE_RATES,
        transaction.with_new_ids(EXCHANGE_RATES, quotes, CURRENCY_PAIR_KEY),
    )


UPDATE_RATES_JOB = Job(
    "job_update_exchange_rates",
    EXCHANGE_RATES,
    _append_next_rates,
    "seeded {count} new rate rows",
)


def update_exchange_rates(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
    change: Column | None = None,
) -> DataFrame:
    """Append the next rate for every currency pair. Returns the appended rows, or an empty DataFrame on failure."""
    run = run_job(
        open_state(spark, data_dir, state_dir),
        UPDATE_RATES_JOB.configured(change=change),
        clock,
    )
    if run.rows is None:
        return create_empty_df(
            spark,
            f"{EXCHANGE_RATES.ddl}, previous_id bigint, previous_rate decimal(18,6)",
        )
    return run.rows


def aggregate_daily_ohlc(rates: DataFrame) -> DataFrame:
    """Compute the open, high, low and close (OHLC) rates and the quote count per currency pair and UTC day."""
    sort_key = F.struct("fetched_at", "id")
    return rates.groupBy(
        *CURRENCY_PAIR_KEY, utc_date("fetched_at").alias("rate_date")
    ).agg(
        F.min_by("rate", sort_key).alias("open_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        F.max_by("rate", sort_key).alias("close_rate"),
        F.count("*").alias("quote_count"),
    )


def archive_daily_rates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert daily OHLC rates into the archive and return the full archive; see ``aggregate_daily_ohlc``.

    Archived days remain after their quotes are deleted. A partially deleted day keeps the row with more quotes.
    """
    keys = [*CURRENCY_PAIR_KEY, "rate_date"]
    with open_state(spark, data_dir, state_dir).transaction() as transaction:
        daily_ohlc = aggregate_daily_ohlc(transaction.read(EXCHANGE_RATES))
        archive = upsert(
            transaction.read(DAILY_RATES), daily_ohlc, keys, version="quote_count"
        )
        return transaction.replace(DAILY_RATES, archive.select(*DAILY_RATES.columns))
