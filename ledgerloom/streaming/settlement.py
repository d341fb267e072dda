"""Invoice balances, incrementally updated from invoice and payment streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.changes import union_by_name
from ledgerloom.schema import INVOICES, PAYMENTS, partition_by_id_range, plain_table
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import StateStore, Transaction
from ledgerloom.streaming.replay import replay_table
from ledgerloom.streaming.sink import upsert_aggregates, start_stream

# Rows with a null amount hold payments whose invoice has not arrived yet.
INVOICE_BALANCES = plain_table(
    "invoice_balances",
    partition_by_id_range("invoice_id"),
    invoice_id="bigint",
    amount="decimal(14,2)",
    payment_count="bigint",
    paid_total="decimal(24,2)",
    last_paid_at="timestamp",
    balance="decimal(24,2)",
)


def start_settlements_stream(
    state: StateStore,
    invoices: DataFrame,
    payments: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate invoices and payments into one balance per invoice, regardless of arrival order.

    There is no bound on lateness, so a stream-stream join would have to retain every row indefinitely. Instead,
    each row is treated as a partial balance, and each micro-batch is merged into the stored balances.
    """
    partial_balances = union_by_name(
        invoices.select(
            F.col("id").alias("invoice_id"), "amount", F.lit(0).alias("payment_count")
        ),
        payments.select(
            "invoice_id",
            F.lit(1).alias("payment_count"),
            F.col("amount").alias("paid_total"),
            F.col("paid_at").alias("last_paid_at"),
        ),
    )
    return start_stream(
        state, "invoice_settlement", partial_balances, _update_balances, every
    )


def stream_invoice_settlement(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Replay invoices and payments as streams and return each invoice's balance; see ``start_settlements_stream``."""
    state = open_state(spark, data_dir, state_dir)
    start_settlements_stream(
        state,
        replay_table(state, data_dir, INVOICES),
        replay_table(state, data_dir, PAYMENTS),
    ).awaitTermination()
    return state.read(INVOICE_BALANCES).filter(F.col("amount").isNotNull())


def summed_balances(partial_balances: DataFrame) -> DataFrame:
    """Aggregate partial balances into one ``INVOICE_BALANCES`` row per invoice."""
    totals = partial_balances.groupBy("invoice_id").agg(
        F.max("amount").alias("amount"),
        F.sum("payment_count").alias("payment_count"),
        F.zeroifnull(F.sum("paid_total")).cast("decimal(24,2)").alias("paid_total"),
        F.max("last_paid_at").alias("last_paid_at"),
    )
    return totals.withColumn(
        "balance", (F.col("amount") - F.col("paid_total")).cast("decimal(24,2)")
    )


def _update_balances(transaction: Transaction, batch: DataFrame) -> None:
    upsert_aggregates(
        transaction,
        INVOICE_BALANCES,
        summed_balances(batch),
        ["invoice_id"],
        summed_balances,
    )
