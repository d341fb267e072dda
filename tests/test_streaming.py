"""Tests that streaming results match batch results regardless of arrival order or crashes."""

from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerloom.cli import discover_entry_points
from ledgerloom.jobs.sales_summary import (
    backfill_daily_sales_summary,
    refresh_daily_sales_summary,
)
from ledgerloom.schema import (
    CRON_JOB_LOGS,
    DAILY_SALES_SUMMARY,
    INBOUND_RECORDS,
    SALES_ORDERS,
    STOCK_ALERTS,
)
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import Transaction
from ledgerloom.streaming import sink
from ledgerloom.streaming.monitoring import (
    FAILING_PERIODS,
    JOB_INCIDENTS,
    follow_error_rates,
    follow_incidents,
)
from ledgerloom.streaming.replay import replay_table, read_file_stream
from ledgerloom.streaming.sales import (
    LIVE_DAILY_SALES,
    follow_new_orders,
    follow_order_changes,
)
from ledgerloom.streaming.sink import start_stream
from ledgerloom.streaming.stock import follow_stock_readings
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CLOCK,
    TODAY,
    add_files,
    arrow_table,
    assert_matches_sql,
    day,
    executed_plan,
    record,
    values,
    write_extract,
)

STREAMS = {
    name: function
    for name, function in discover_entry_points().items()
    if name.startswith("stream_")
}
STREAMED_TABLES = {
    "stream_latest_rates": ["exchange_rates"],
    "stream_daily_sales": ["sales_orders"],
    "stream_invoice_settlement": ["invoices", "payments"],
    "stream_job_error_rates": ["cron_job_logs"],
    "stream_job_incidents": ["cron_job_logs"],
}
MINUTE = timedelta(minutes=1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new file, reruns the stream and asserts it has no stateful operators."""
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()

    def write_and_process(state, start_query, table, rows):
        pq.write_table(
            arrow_table(table, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        query = start_query(state, read_file_stream(spark, str(landing_dir), table))
        query.awaitTermination()
        assert not query.lastProgress.stateOperators

    return write_and_process


def run_for_all_streams(action) -> dict[str, Future]:
    """Run the action for all streams concurrently, since a single stream leaves most cores idle on small data."""
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {name: pool.submit(action, name) for name in STREAMS}


@pytest.fixture(scope="module")
def crashed_and_resumed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("crashes")
    data_dir = write_extract(base_dir, generate_edge_case_tables(seed=4))
    original_claim_batch = sink.claim_batch
    pending_crashes = defaultdict(lambda: ["before", "after"])

    def crash_on_commit(transaction, stream_name):
        if pending_crashes[stream_name].pop(0) == "after":
            Transaction.commit(transaction)
        raise InterruptedError("power cut")

    def claim_batch_with_fault_injection(transaction, stream, batch_id):
        if batch_id == 1 and pending_crashes[stream]:
            transaction.commit = lambda: crash_on_commit(transaction, stream)
        return original_claim_batch(transaction, stream, batch_id)

    def crash_twice_and_resume(name):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="power cut"):
                STREAMS[name](spark, data_dir, str(base_dir / name))
        return STREAMS[name](spark, data_dir, str(base_dir / name))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sink, "claim_batch", claim_batch_with_fault_injection)
        return data_dir, run_for_all_streams(crash_twice_and_resume)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crashes_before_and_after_commit(
    crashed_and_resumed, name
):
    data_dir, futures = crashed_and_resumed
    assert_matches_sql(futures[name].result(), name, data_dir)


def test_restarted_streams_ingest_new_source_files(spark, tmp_path):
    tables = generate_edge_case_tables(seed=5)

    def add_files_and_restart(name):
        streamed_tables = STREAMED_TABLES.get(name, ["inbound_records"])
        data_dir = add_files(
            tmp_path / name,
            {
                table: rows
                for table, rows in tables.items()
                if table not in streamed_tables
            },
        )
        delivered_rows = {table: [] for table in streamed_tables}
        for chunk_ids in ([0], [1], [2, 3]):
            for chunk_id, table in product(chunk_ids, streamed_tables):
                add_files(tmp_path / name, {table: tables[table][chunk_id::4]})
                delivered_rows[table] += tables[table][chunk_id::4]
            snapshot_dir = tmp_path / f"{name} after {chunk_ids[-1]}"
            snapshot_dir.mkdir()
            result_df = STREAMS[name](spark, data_dir, str(tmp_path / f"{name} state"))
            assert_matches_sql(
                result_df, name, write_extract(snapshot_dir, tables | delivered_rows)
            )

    for future in run_for_all_streams(add_files_and_restart).values():
        future.result()


def test_newer_extract_is_not_replayed_from_start(spark, extract, state_dir):
    for count in (1, 3):
        data_dir = extract(cron_job_logs=[{"job_name": "j", "status": "error"}] * count)
        assert values(
            STREAMS["stream_job_incidents"](spark, data_dir, state_dir), "errors"
        ) == [count]


def test_single_file_is_replayed_in_multiple_micro_batches(spark, extract):
    data_dir = extract(cron_job_logs=[{}] * 6000)
    state = open_state(spark, data_dir)
    batch_sizes = []
    stream = replay_table(state, data_dir, CRON_JOB_LOGS)
    query = start_stream(
        state, "sizes", stream, lambda _, batch_df: batch_sizes.append(batch_df.count())
    )
    query.awaitTermination()
    assert batch_sizes == [2000, 2000, 2000]


def test_new_order_updates_backfilled_summary_and_replays_are_ignored(
    spark, extract, state_dir, deliver
):
    existing_orders = [{"id": row_id, "total_amount": 10} for row_id in range(1, 6)]
    data_dir = extract(sales_orders=existing_orders)
    backfill_daily_sales_summary(spark, data_dir, state_dir)
    state = open_state(spark, data_dir, state_dir)
    for orders in (
        [{"id": 6, "order_no": "NEW", "total_amount": 1}],
        existing_orders[:2],
        existing_orders[2:],
    ):
        deliver(
            state, partial(follow_new_orders, now=lambda: CLOCK), SALES_ORDERS, orders
        )
        assert values(state.read(DAILY_SALES_SUMMARY).drop("id", "generated_at")) == [
            (TODAY, 6, 51, 8.5)
        ]
    assert values(
        refresh_daily_sales_summary(spark, data_dir, state_dir), "total_orders"
    ) == [6]


def test_micro_batch_is_retried_after_write_conflict(spark, extract, deliver):
    state, attempts = open_state(spark, extract()), []

    def append_with_conflict(transaction, batch_df):
        attempts.append(transaction.append(CRON_JOB_LOGS, batch_df))
        if len(attempts) == 1:
            with state.transaction() as other_transaction:
                other_transaction.append(
                    CRON_JOB_LOGS, batch_df.withColumn("id", F.col("id") + 1)
                )

    def start_query(state, log_stream):
        return start_stream(state, "copies", log_stream, append_with_conflict)

    deliver(state, start_query, CRON_JOB_LOGS, [{}])
    assert len(attempts) == 2 and values(state.read(CRON_JOB_LOGS), "id") == [1, 2]


def test_late_arriving_error_merges_two_incidents(spark, extract, deliver):
    state = open_state(spark, extract())

    def deliver_errors_at(*minutes):
        rows = [
            {"job_name": "j", "status": "error", "run_at": CLOCK + m * MINUTE}
            for m in minutes
        ]
        deliver(state, follow_incidents, CRON_JOB_LOGS, rows)
        return values(state.read(JOB_INCIDENTS), "started_at", "errors")

    assert deliver_errors_at(0, 180, 271) == [
        (CLOCK, 1),
        (CLOCK + 180 * MINUTE, 1),
        (CLOCK + 271 * MINUTE, 1),
    ]
    assert deliver_errors_at(90) == [(CLOCK, 3), (CLOCK + 271 * MINUTE, 1)]


def test_late_arriving_successes_retract_failing_periods(spark, extract, deliver):
    state = open_state(spark, extract())
    deliver(
        state, follow_error_rates, CRON_JOB_LOGS, [{"job_name": "j", "status": "error"}]
    )
    assert state.read(FAILING_PERIODS).count() == 6
    deliver(
        state,
        follow_error_rates,
        CRON_JOB_LOGS,
        [{"job_name": "j", "run_at": CLOCK - MINUTE}] * 2,
    )
    assert values(state.read(FAILING_PERIODS)) == [("j", CLOCK, 1, 1)]


def test_large_batches_emit_and_retract_failing_periods_without_broadcast(
    spark, extract, deliver, monkeypatch
):
    state = open_state(spark, extract())
    original_write = Transaction._write
    plans = []

    def capture_plan_and_write(transaction, table, df, *options):
        plans.append(executed_plan(df))
        return original_write(transaction, table, df, *options)

    monkeypatch.setattr(Transaction, "_write", capture_plan_and_write)
    runs = [{"job_name": f"j{n}"} for n in range(17_000)]
    deliver(
        state,
        follow_error_rates,
        CRON_JOB_LOGS,
        [run | {"status": "error"} for run in runs],
    )
    assert state.read(FAILING_PERIODS).count() == 6 * len(runs)
    deliver(state, follow_error_rates, CRON_JOB_LOGS, runs[1:] + runs[2:])
    assert (
        values(state.read(FAILING_PERIODS), "job_name", "runs", "errors")
        == [("j0", 1, 1)] * 6 + [("j1", 2, 1)] * 6
    )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_alert_resolved_between_batches_does_not_suppress_new_alerts(
    spark, extract, deliver
):
    state = open_state(spark, extract(products=[{}]))

    def deliver_stock_reading(quantity):
        row = record(
            quantity,
            "inventory",
            {"product_id": "1", "quantity": str(quantity)},
            "upsert",
        )
        deliver(state, follow_stock_readings, INBOUND_RECORDS, [row])
        return values(state.read(STOCK_ALERTS), "current_qty", "alert_status")

    assert deliver_stock_reading(3) == deliver_stock_reading(2) == [(3, "open")]
    with state.transaction() as transaction:
        transaction.replace(
            STOCK_ALERTS,
            transaction.read(STOCK_ALERTS).withColumn(
                "alert_status", F.lit("resolved")
            ),
        )
    assert deliver_stock_reading(1) == [(1, "open"), (3, "resolved")]


def test_order_stream_applies_date_change_and_cancellation_and_ignores_stale_update(
    spark, extract, deliver
):
    state = open_state(
        spark,
        extract(
            sales_orders=[{"order_no": "A", "total_amount": 5}, {"total_amount": 1}]
        ),
    )

    def deliver_order_change(minutes, **columns):
        payload = {"order_no": "A", "customer_id": "1", **columns}
        row = record(
            minutes, "sales_orders", payload, "upsert", CLOCK + minutes * MINUTE
        )
        deliver(state, follow_order_changes, INBOUND_RECORDS, [row, row])
        return values(state.read(LIVE_DAILY_SALES))

    expected_after_date_change = [(day("2025-01-01"), 1, 7), (TODAY, 1, 1)]
    assert (
        deliver_order_change(2, order_date="2025-01-01T00:00:00Z", total_amount="7")
        == expected_after_date_change
    )
    assert deliver_order_change(1, total_amount="99") == expected_after_date_change
    assert deliver_order_change(3, status="cancelled") == [(TODAY, 1, 1)]
