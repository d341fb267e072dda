"""Maintain the current exchange rate for each currency pair as quotes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.changes import union_by_name
from ledgerloom.reports.rates import latest_rates
from ledgerloom.schema import EXCHANGE_RATES, plain_table
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import StateStore, Transaction
from ledgerloom.streaming.replay import replay_table
from ledgerloom.streaming.sink import start_stream

CURRENT_RATES = plain_table(
    "current_rates", **{field.name: field.type for field in EXCHANGE_RATES.fields}
)


def start_quotes_stream(
    state: StateStore, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the latest quote for each currency pair.

    Each micro-batch is compared with the stored quotes, so a late-arriving quote never overwrites a newer one.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.replace(
            CURRENT_RATES,
            latest_rates(union_by_name(transaction.read(CURRENT_RATES), batch_df)),
        )

    return start_stream(state, "latest_rates", quotes, process_batch, every)


def stream_latest_rates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Replay the rate history as a stream and return the current rates; see ``start_quotes_stream``."""
    state = open_state(spark, data_dir, state_dir)
    start_quotes_stream(
        state, replay_table(state, data_dir, EXCHANGE_RATES)
    ).awaitTermination()
    return state.read(CURRENT_RATES)
