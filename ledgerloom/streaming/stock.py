"""Low-stock alerts raised from a stream of stock readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.ingest.records import parse_valid_rows
from ledgerloom.jobs.stock_alerts import STOCK_KEY, find_low_stock, raise_alerts
from ledgerloom.operators.ranking import get_top_n_per_key
from ledgerloom.schema import INBOUND_RECORDS, INVENTORY, PRODUCTS, STOCK_ALERTS
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import StateStore, Transaction
from ledgerloom.sources.tables import scan_table
from ledgerloom.streaming.replay import replay_table
from ledgerloom.streaming.sink import start_stream


def follow_stock_readings(
    state: StateStore, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Raise an alert for the first low-stock reading per product and warehouse, unless one is already open.

    Each micro-batch is checked against the current products and alerts tables, so an alert that has since
    been resolved does not suppress a new one.
    """
    return start_stream(
        state,
        "low_stock_alerts",
        parse_valid_rows(records, INVENTORY, "upsert"),
        _raise_low_stock_alerts,
        every,
    )


def stream_low_stock_alerts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Replay the stock readings as a stream and return the new alerts; see ``follow_stock_readings``."""
    state = open_state(spark, data_dir, state_dir)
    follow_stock_readings(
        state, replay_table(state, data_dir, INBOUND_RECORDS)
    ).awaitTermination()
    return state.read(STOCK_ALERTS).join(
        scan_table(spark, data_dir, STOCK_ALERTS), "id", "anti"
    )


def _raise_low_stock_alerts(transaction: Transaction, readings: DataFrame) -> None:
    low_stock = find_low_stock(readings, transaction.read(PRODUCTS))
    raise_alerts(
        transaction,
        get_top_n_per_key(low_stock, STOCK_KEY, ["updated_at", "record_id"], 1),
        F.col("updated_at"),
    )
