"""Post received purchase orders to inventory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP
from ledgerloom.facts import sum_quantity_by_product
from ledgerloom.functions.dates import timestamp_lit
from ledgerloom.functions.money import checked_cast
from ledgerloom.ingest.quarantine import flag_orphans, quarantine_rows
from ledgerloom.jobs.stock_alerts import STOCK_KEY
from ledgerloom.schema import (
    BOOKED_PURCHASE_ITEMS,
    BOOKED_PURCHASE_ORDERS,
    INVENTORY,
    plain_table,
)
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import Transaction

POSTED_ORDERS = plain_table(
    "posted_purchase_orders", po_id="bigint", posted_at="timestamp"
)
RECEIVING_WAREHOUSE = "MAIN"


def post_receipts(transaction: Transaction, clock: datetime) -> DataFrame:
    """Add the line items of received, unposted orders to the receiving warehouse's stock.

    Orders are marked as posted in the same transaction, so reruns are idempotent. Returned goods are included, and
    lines for unknown products are quarantined. A quantity overflow fails the whole run. Returns the full
    inventory with ``received_units`` and ``merge_result``.
    """
    received = transaction.read(BOOKED_PURCHASE_ORDERS).filter(
        F.col("status") == "received"
    )
    postings = received.select(
        F.col("id").alias("po_id"), timestamp_lit(clock).alias("posted_at")
    )
    new_postings = transaction.append(
        POSTED_ORDERS, postings.join(transaction.read(POSTED_ORDERS), "po_id", "anti")
    )
    lines = transaction.materialize(
        transaction.read(BOOKED_PURCHASE_ITEMS).join(new_postings, "po_id", "semi")
    )
    lines = flag_orphans(lines, INVENTORY, transaction.read).withColumnRenamed(
        "orphan_reason", "reason"
    )
    orphan_lines = lines.filter(F.col("reason").isNotNull()).withColumn(
        "outcome", F.lit("orphan")
    )
    quarantine_rows(transaction, BOOKED_PURCHASE_ITEMS, orphan_lines)

    units = sum_quantity_by_product(
        lines.filter(F.col("reason").isNull()), "received_units"
    )
    units_with_ids = transaction.with_new_ids(
        INVENTORY, units.withColumn("warehouse", F.lit(RECEIVING_WAREHOUSE)), STOCK_KEY
    )
    stock_deltas = transaction.materialize(
        units_with_ids.withColumnRenamed("id", "new_id")
    )

    def apply_deltas(stock: DataFrame) -> DataFrame:
        return stock_deltas.join(stock, STOCK_KEY, "left").select(
            F.coalesce("id", "new_id").alias("id"),
            *STOCK_KEY,
            checked_cast(
                F.zeroifnull("quantity") + F.col("received_units"), "int", "quantity"
            ),
            timestamp_lit(clock).alias("updated_at"),
            "received_units",
            F.when(F.col("id").isNull(), "inserted")
            .otherwise("updated")
            .alias("merge_result"),
        )

    return transaction.merge(INVENTORY, stock_deltas, STOCK_KEY, apply_deltas).fillna(
        {"received_units": 0, "merge_result": "kept"}
    )


def receive_purchase_orders(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
) -> DataFrame:
    """Post each received purchase order to inventory exactly once, without an audit row; see ``post_receipts``."""
    with open_state(spark, data_dir, state_dir).transaction() as transaction:
        return post_receipts(transaction, clock)
