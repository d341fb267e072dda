"""Incrementally update daily sales from new orders and order changes."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.clock import EXTRACT_TIMESTAMP
from ledgerloom.facts import exclude_cancelled
from ledgerloom.functions.dates import utc_date
from ledgerloom.functions.money import checked_cast, mean_amount
from ledgerloom.ingest.records import parse_valid_rows
from ledgerloom.jobs.sales_summary import upsert_summary
from ledgerloom.operators.changes import union_by_name
from ledgerloom.operators.joins import (
    filter_to_matching_keys,
    exclude_existing_keys,
    build_range_filter,
)
from ledgerloom.operators.ranking import get_latest_per_key
from ledgerloom.reports.sales import aggregate_daily_sales
from ledgerloom.schema import (
    DAILY_SALES_SUMMARY,
    INBOUND_RECORDS,
    SALES_ORDERS,
    plain_table,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import StateStore, Transaction
from ledgerloom.streaming.replay import replay_table
from ledgerloom.streaming.sink import start_stream

_DAILY_SALES_TYPES = {
    "summary_date": "date",
    "total_orders": "bigint",
    "total_revenue": "decimal(16,2)",
}
LIVE_DAILY_SALES = plain_table("live_daily_sales", **_DAILY_SALES_TYPES)
# Daily totals of all orders processed by the new-orders stream.
STREAMED_SALES = plain_table("streamed_sales", **_DAILY_SALES_TYPES)
# Every change applied to the totals. An order with no entry here is counted using its stored values.
APPLIED_ORDER_CHANGES = plain_table(
    "applied_order_changes",
    order_no="string",
    received_at="timestamp",
    record_id="bigint",
    status="string",
    order_date="timestamp",
    total_amount="decimal(14,2)",
)


def follow_new_orders(
    state: StateStore,
    orders: DataFrame,
    now: Callable[[], datetime],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that adds new orders, however late, to the daily summary, timestamping updates with ``now()``.

    Orders not yet stored are appended to the orders table, so a later refresh includes them, and are added to the
    summary's existing totals. Replayed orders are already stored and may have been counted by a backfill or refresh.
    They count only toward the stream's own totals, which replace a day's summary once they cover more orders.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        stored_df = transaction.read(SALES_ORDERS).filter(
            build_range_filter(batch_df, "id")
        )
        writes = {
            SALES_ORDERS: lambda: transaction.append(
                SALES_ORDERS, exclude_existing_keys(batch_df, stored_df, ["id"])
            ),
            STREAMED_SALES: lambda: transaction.replace(
                STREAMED_SALES,
                _apply_daily_deltas(transaction.read(STREAMED_SALES), batch_df),
            ),
        }
        new_orders_df, stream_totals_df = run_concurrently(
            state.spark, lambda table: writes[table](), writes
        )
        updated_summary_df = _apply_daily_deltas(
            transaction.read(DAILY_SALES_SUMMARY), new_orders_df
        )
        candidates_df = union_by_name(
            stream_totals_df.withColumn("rank", F.lit(0)),
            updated_summary_df.withColumn("rank", F.lit(1)),
        )
        affected_df = filter_to_matching_keys(
            candidates_df, _to_daily_deltas(batch_df), ["summary_date"]
        )
        totals_df = get_latest_per_key(
            affected_df, ["summary_date"], ["total_orders", "rank"]
        ).drop("rank")
        avg_order_value = mean_amount(F.col("total_revenue"), F.col("total_orders"))
        upsert_summary(
            transaction, totals_df.withColumn("avg_order_value", avg_order_value), now()
        )

    return start_stream(state, "daily_sales", orders, process_batch, every)


def _to_daily_deltas(orders: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Return each non-cancelled order's signed contribution to the daily totals."""
    return exclude_cancelled(orders).select(
        utc_date("order_date").alias("summary_date"),
        F.lit(sign).alias("total_orders"),
        (F.col("total_amount") * sign).alias("total_revenue"),
    )


def _apply_daily_deltas(
    daily_totals: DataFrame, orders: DataFrame, sign: Column | int = 1
) -> DataFrame:
    """Add orders to the daily totals, or subtract them where ``sign`` is -1."""
    return (
        union_by_name(daily_totals, _to_daily_deltas(orders, sign))
        .groupBy("summary_date")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            checked_cast(F.sum("total_revenue"), "decimal(16,2)", "total_revenue"),
        )
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
) -> DataFrame:
    """Replay the orders as a stream and return the daily summary metrics; see ``follow_new_orders``."""
    state = open_state(spark, data_dir, state_dir)
    follow_new_orders(
        state, replay_table(state, data_dir, SALES_ORDERS), lambda: clock
    ).awaitTermination()
    return state.read(DAILY_SALES_SUMMARY).drop("id", "generated_at")


def follow_order_changes(
    state: StateStore, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains daily totals of the stored orders as upserts modify, redate or cancel them.

    The totals are fully aggregated once. After that, each change retracts the order's previous version and adds
    the new one, so orders must only be modified through this stream.
    """
    with state.transaction() as transaction:
        if not transaction.owns(LIVE_DAILY_SALES):
            totals_df = aggregate_daily_sales(transaction.read(SALES_ORDERS))
            transaction.replace(
                LIVE_DAILY_SALES, totals_df.select(*LIVE_DAILY_SALES.columns)
            )
    changes = parse_valid_rows(records, SALES_ORDERS, "upsert").select(
        *APPLIED_ORDER_CHANGES.columns
    )
    return start_stream(
        state, "sales_with_changes", changes, _apply_order_changes, every
    )


def stream_sales_with_changes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Replay the order changes as a stream and return the daily totals; see ``follow_order_changes``."""
    state = open_state(spark, data_dir, state_dir)
    follow_order_changes(
        state, replay_table(state, data_dir, INBOUND_RECORDS)
    ).awaitTermination()
    return state.read(LIVE_DAILY_SALES)


def build_order_changelog(
    existing_versions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each order's latest change with ``sign`` 1 and the version it supersedes with ``sign`` -1.

    A change is ignored unless it is newer than all existing versions. A stored order is an existing version with
    no arrival time, so it is older than any change.
    """
    changed_keys_df = changes.select("order_no").distinct()
    versions_df = union_by_name(
        existing_versions.join(changed_keys_df, "order_no", "semi").withColumn(
            "sign", F.lit(-1)
        ),
        changes.withColumn("sign", F.lit(1)),
    )
    version = F.struct(
        *(name for name in APPLIED_ORDER_CHANGES.columns if name != "order_no")
    )
    old, new = F.col("old"), F.col("new")
    return (
        versions_df.groupBy("order_no")
        .agg(
            F.max(F.when(F.col("sign") < 0, version)).alias("old"),
            F.max(F.when(F.col("sign") > 0, version)).alias("new"),
        )
        .filter(old.isNull() | (new > old))
        .select(
            "order_no",
            F.stack(F.lit(2), F.lit(-1), old, F.lit(1), new).alias("sign", "version"),
        )
        .filter(F.col("version").isNotNull())
        .select("order_no", "version.*", "sign")
    )


def _apply_order_changes(transaction: Transaction, changes: DataFrame) -> None:
    existing_df = union_by_name(
        transaction.read(SALES_ORDERS), transaction.read(APPLIED_ORDER_CHANGES)
    )
    changelog_df = transaction.materialize(
        build_order_changelog(
            existing_df.filter(build_range_filter(changes, "order_no")), changes
        )
    )
    totals_df = _apply_daily_deltas(
        transaction.read(LIVE_DAILY_SALES), changelog_df, F.col("sign")
    )
    transaction.replace(LIVE_DAILY_SALES, totals_df.filter(F.col("total_orders") > 0))
    transaction.append(
        APPLIED_ORDER_CHANGES, changelog_df.filter(F.col("sign") > 0).drop("sign")
    )
