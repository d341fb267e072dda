"""Tests that tables are partitioned by period, jobs and merges preserve that layout, and retention frees space."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ledgerloom.ingest.merges import merge_order_changes
from ledgerloom.jobs.invoices import settle_paid_invoices
from ledgerloom.jobs.sales_summary import refresh_daily_sales_summary
from ledgerloom.plans.storage import partition_history_tables, reclaim_expired_history
from ledgerloom.schema import CRON_JOB_LOGS, EXCHANGE_RATES, INVOICES, SALES_ORDERS
from ledgerloom.sources.state import StateStore
from ledgerloom.sources.tables import scan_date_range, scan_table
from tests.support import CLOCK, TODAY, day, record, values

DAY = timedelta(days=1)


def list_data_files(directory) -> set[Path]:
    return set(Path(str(directory).removeprefix("file:")).rglob("*.parquet"))


def test_history_is_partitioned_and_sorted_without_data_loss(
    spark, small_extract, state_dir
):
    daily_stats = values(partition_history_tables(spark, small_extract, state_dir))
    assert len({row[:2] for row in daily_stats}) == len(daily_stats)
    assert all(
        timedelta() <= row_date - period_start <= 30 * DAY
        for _, row_date, period_start, *_ in daily_stats
    )
    for table in (SALES_ORDERS, INVOICES, EXCHANGE_RATES, CRON_JOB_LOGS):
        rows = values(scan_table(spark, state_dir, table))
        assert rows == values(scan_table(spark, small_extract, table))
        assert sum(row[3] for row in daily_stats if row[0] == table.name) == len(rows)
        for file in list_data_files(Path(state_dir, table.name)):
            sort_keys = pq.ParquetFile(file).read(list(table.layout.order))
            assert sort_keys == sort_keys.sort_by(
                [(column, "ascending") for column in table.layout.order]
            )

    files = list_data_files(state_dir)
    assert (
        values(partition_history_tables(spark, small_extract, state_dir)) == daily_stats
        and list_data_files(state_dir) == files
    )
    week_df = scan_date_range(
        spark, state_dir, SALES_ORDERS, day("2025-03-01"), day("2025-03-07")
    )
    assert values(week_df) == values(
        scan_date_range(
            spark, small_extract, SALES_ORDERS, day("2025-03-01"), day("2025-03-07")
        )
    )
    assert 1 <= len(week_df.inputFiles()) <= 2


def test_merge_rewrites_only_affected_partitions_and_refresh_prunes_old_ones(
    spark, extract, state_dir
):
    upsert_record = record(
        1,
        "sales_orders",
        {"order_no": "X2", "customer_id": "1", "total_amount": "5"},
        "upsert",
    )
    orders = [
        {"order_date": CLOCK - days_ago * DAY, "total_amount": 1}
        for days_ago in (300, 200, 200, 0)
    ]
    data_dir = extract(
        customers=[{}], sales_orders=orders, inbound_records=[upsert_record]
    )
    state = StateStore(spark, state_dir)
    partition_history_tables(spark, data_dir, state_dir)
    oldest_path, middle_path, recent_path = state.begin().paths(SALES_ORDERS)
    merge_order_changes(spark, data_dir, state_dir)
    assert {oldest_path, middle_path, recent_path} - set(
        state.begin().paths(SALES_ORDERS)
    ) == {middle_path}

    # Deliberately corrupt the oldest partition so the refresh fails if it reads it.
    for file in list_data_files(oldest_path):
        file.write_text("this is not Parquet")
    summary_df = refresh_daily_sales_summary(spark, data_dir, state_dir)
    assert values(summary_df, "summary_date", "total_orders", "total_revenue") == [
        (TODAY, 2, 6)
    ]


def test_settlement_writes_no_helper_columns_and_noop_run_rewrites_no_files(
    spark, extract, state_dir
):
    data_dir = extract(invoices=[{}, {}], payments=[{}])
    assert values(settle_paid_invoices(spark, data_dir, state_dir), "id", "status") == [
        (1, "paid"),
        (2, "pending"),
    ]
    files = list_data_files(state_dir)
    assert all(pq.read_schema(file).names == INVOICES.columns for file in files)
    settle_paid_invoices(spark, data_dir, state_dir)
    assert list_data_files(state_dir) == files


def test_nightly_retention_runs_reclaim_storage(spark, extract, state_dir):
    def generate_daily_rows(column, num_days):
        return [
            {column: CLOCK - days_ago * DAY}
            for days_ago in range(num_days)
            for _ in range(1000)
        ]

    data_dir = extract(
        cron_job_logs=generate_daily_rows("run_at", 10),
        exchange_rates=generate_daily_rows("fetched_at", 40),
        job_run_details=[*generate_daily_rows("end_time", 8), {}],
    )
    original_contents = {file: file.read_bytes() for file in list_data_files(data_dir)}
    report_df = reclaim_expired_history(spark, data_dir, state_dir)
    expected = {
        "cron_job_logs": [(3000, 7001), (1000, 6002), (1000, 5003)],
        "exchange_rates": [(10_000, 30_000), (1000, 29_000), (1000, 28_000)],
        "job_run_details": [(1000, 7001), (1000, 6001), (1000, 5001)],
    }
    for table_name, counts in expected.items():
        runs = [row[2:] for row in values(report_df) if row[1] == table_name]
        assert [run[:3] for run in runs] == [
            (deleted, retained, retained) for deleted, retained in counts
        ]
        assert (
            runs[0][3]
            > runs[2][3]
            == sum(
                file.stat().st_size
                for file in list_data_files(Path(state_dir, table_name))
            )
        )
    assert original_contents == {
        file: file.read_bytes() for file in list_data_files(data_dir)
    }
