"""Tests for maintenance jobs, run individually and in plans, against hand-computed results."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs.invoices import (
    MARK_OVERDUE_JOB,
    SETTLE_INVOICES_JOB,
    mark_overdue_invoices,
)
from ledgerloom.jobs.rates import (
    UPDATE_RATES_JOB,
    archive_daily_rates,
    generate_next_rates,
    update_exchange_rates,
)
from ledgerloom.jobs.retention import CLEANUP_JOB, cleanup_history, purge_run_details
from ledgerloom.jobs.runner import run_job
from ledgerloom.jobs.sales_summary import (
    REFRESH_SUMMARY_JOB,
    refresh_daily_sales_summary,
)
from ledgerloom.jobs.stock_alerts import RESOLVE_ALERTS_JOB, check_low_stock
from ledgerloom.plans.cycle import get_due_runs, run_maintenance_cycle
from ledgerloom.plans.recovery import maintain_with_orders, resume_after_outage
from ledgerloom.reports.listings import list_overdue_invoices, list_sales_summary
from ledgerloom.reports.sales import aggregate_daily_sales
from ledgerloom.schema import (
    CRON_JOB_LOGS,
    EXCHANGE_RATES,
    INVOICES,
    SALES_ORDERS,
    STOCK_ALERTS,
)
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import StateStore
from ledgerloom.sources.tables import scan_table
from tests.support import CLOCK, TODAY, at, day, create_df, values

DAY = timedelta(days=1)


@pytest.fixture
def small_shop(extract):
    """Create an extract with eight products, six orders, five invoices and four rates, dated relative to CLOCK."""
    orders = [(3, 17500), (2, 9800), (1, 62500), (1, 1200), (0, 24500), (0, 5800)]
    invoices = [
        (-3, "pending"),
        (-2, "paid"),
        (-1, "pending"),
        (29, "pending"),
        (30, "pending"),
    ]
    rates = {"USD": "36.25", "EUR": "39.48", "JPY": "0.2431", "CNY": "4.982"}
    return extract(
        products=[
            {"reorder_level": level} for level in (15, 10, 8, 100, 30, 40, 25, 60)
        ],
        inventory=[
            {"quantity": quantity} for quantity in (42, 6, 20, 75, 120, 33, 12, 200)
        ],
        sales_orders=[
            {"order_date": CLOCK - days_ago * DAY, "total_amount": amount}
            for days_ago, amount in orders
        ],
        invoices=[
            {"due_date": TODAY + due_in_days * DAY, "status": status}
            for due_in_days, status in invoices
        ],
        exchange_rates=[
            {"base_currency": base, "quote_currency": "THB", "rate": rate}
            for base, rate in rates.items()
        ],
    )


def read_audit_log(spark, state_dir):
    rows = values(
        scan_table(spark, state_dir, CRON_JOB_LOGS),
        "id",
        "job_name",
        "status",
        "message",
    )
    assert len({row[0] for row in rows}) == len(rows)
    return [row[1:] for row in rows]


def test_two_maintenance_cycles_end_to_end(spark, small_shop, state_dir):
    run_maintenance_cycle(spark, small_shop, state_dir)
    summary_df = list_sales_summary(spark, state_dir)
    assert values(summary_df.drop("id", "generated_at")) == [
        (TODAY - 3 * DAY, 1, 17500, 17500),
        (TODAY - 2 * DAY, 1, 9800, 9800),
        (TODAY - DAY, 2, 63700, 31850),
        (TODAY, 2, 30300, 15150),
    ]

    run_maintenance_cycle(spark, small_shop, state_dir)
    assert values(list_sales_summary(spark, state_dir)) == values(summary_df)
    assert values(list_overdue_invoices(spark, state_dir), "id") == [1, 3]
    assert values(scan_table(spark, state_dir, STOCK_ALERTS), "product_id") == [
        2,
        4,
        6,
        7,
    ]
    assert len(set(values(scan_table(spark, state_dir, EXCHANGE_RATES), "id"))) == 12
    assert read_audit_log(spark, state_dir) == [
        row
        for invoice_count, alert_count in ((2, 4), (0, 0))
        for row in (
            ("job_update_exchange_rates", "success", "seeded 4 new rate rows"),
            ("job_daily_sales_summary", "success", "summary upserted for last 7 days"),
            (
                "job_mark_overdue_invoices",
                "success",
                f"{invoice_count} invoice(s) marked overdue",
            ),
            ("job_check_low_stock", "success", f"{alert_count} new alert(s)"),
            ("job_cleanup", "success", "old logs and fx history trimmed"),
        )
    ]


def test_summary_refresh_upserts_eight_day_window_and_future_dates_without_deleting(
    spark, extract
):
    earlier = at("2025-06-01")
    data = extract(
        sales_orders=[
            {"order_date": at("2025-06-22 23:59:59.999999"), "total_amount": 1},
            {"order_date": at("2025-06-23"), "total_amount": 2, "status": "draft"},
            {"order_date": at("2025-06-23"), "total_amount": 3, "currency": "USD"},
            {"order_date": at("2025-06-25"), "total_amount": 4, "status": "cancelled"},
            {"order_date": at("2025-07-01"), "total_amount": 5},
        ],
        daily_sales_summary=[
            {
                "id": 70,
                "summary_date": day("2025-06-23"),
                "total_revenue": 99,
                "generated_at": earlier,
            },
            {
                "id": 71,
                "summary_date": day("2025-06-25"),
                "total_revenue": 99,
                "generated_at": earlier,
            },
        ],
    )
    summary_df = refresh_daily_sales_summary(spark, data)
    updated, stale, inserted = values(
        summary_df, "id", "summary_date", "total_revenue", "generated_at"
    )
    assert updated == (70, day("2025-06-23"), 5, CLOCK)
    assert stale == (71, day("2025-06-25"), 99, earlier)
    assert inserted[1:] == (day("2025-07-01"), 5, CLOCK)


def test_avg_order_value_avoids_double_rounding(spark):
    orders_df = spark.range(20_001).selectExpr(
        "'draft' AS status",
        "timestamp_seconds(0) AS order_date",
        "if(id = 0, 100, 0)::decimal(14,2) AS total_amount",
    )
    assert values(aggregate_daily_sales(orders_df), "avg_order_value") == [0]


def test_invoice_is_overdue_after_due_date_regardless_of_payments(spark, extract):
    data = extract(
        invoices=[
            {"due_date": TODAY},
            {"due_date": TODAY - DAY, "amount": 5},
            {"status": "overdue"},
        ],
        payments=[{"invoice_id": 2, "amount": 5}],
    )
    rows = values(mark_overdue_invoices(spark, data), "id", "status", "marked")
    assert rows == [(1, "pending", False), (2, "overdue", True), (3, "overdue", False)]


def test_low_stock_alert_is_suppressed_only_by_open_alert_for_same_warehouse(
    spark, extract
):
    data = extract(
        products=[{}, {}, {}, {}, {"is_active": False}, {}, {}],
        inventory=[{"quantity": quantity} for quantity in (10, 0, 0, 0, 0, 11)],
        stock_alerts=[
            {"product_id": 2, "warehouse": "MAIN"},
            {"product_id": 3, "warehouse": "MAIN", "alert_status": "resolved"},
            {"product_id": 4, "warehouse": "main"},
        ],
    )
    alerts_df = check_low_stock(spark, data)
    assert values(alerts_df, "product_id") == [1, 3, 4]
    assert min(values(alerts_df, "id")) > 3


def test_default_rate_change_is_bounded_varied_and_deterministic(spark):
    rates_df = create_df(spark, EXCHANGE_RATES, [{"rate": 1000}] * 500)
    generated_rows = values(generate_next_rates(rates_df, CLOCK), "previous_id", "rate")
    assert generated_rows == values(
        generate_next_rates(rates_df.repartition(7), CLOCK), "previous_id", "rate"
    )
    assert generated_rows != values(
        generate_next_rates(rates_df, CLOCK + DAY), "previous_id", "rate"
    )
    new_rates = [rate for _, rate in generated_rows]
    assert 995 <= min(new_rates) < 995.5 and 1004.5 < max(new_rates) <= 1005


def test_explicit_rate_change_applies_to_latest_quote(spark, extract):
    pair = {"base_currency": "AAA", "quote_currency": "THB"}
    quotes = [
        {**pair, "rate": 7},
        {**pair, "rate": "0.000100"},
        {**pair, "rate": 9, "fetched_at": CLOCK - DAY},
    ]
    new_rates_df = update_exchange_rates(
        spark, extract(exchange_rates=quotes), change=F.lit(0.005)
    )
    assert values(new_rates_df, "previous_id", "rate", "fetched_at") == [
        (2, Decimal("0.000101"), CLOCK)
    ]


def test_rate_overflow_logs_error_and_appends_nothing(spark, extract, state_dir):
    data = extract(exchange_rates=[{"rate": "999999999999"}, {"rate": 1}])
    assert update_exchange_rates(spark, data, state_dir, change=F.lit(0.005)).isEmpty()
    assert scan_table(spark, state_dir, EXCHANGE_RATES).count() == 2
    [(_, status, message)] = read_audit_log(spark, state_dir)
    assert status == "error" and "numeric overflow" in message


def test_failed_job_rolls_back_writes_and_truncates_error_message(
    spark, small_shop, state_dir
):
    def write_then_fail(transaction, run_at):
        MARK_OVERDUE_JOB.work(transaction, run_at)
        raise OSError("é" * 600)

    run = run_job(
        open_state(spark, small_shop, state_dir),
        replace(MARK_OVERDUE_JOB, work=write_then_fail),
        CLOCK,
    )
    assert (run.status, run.rows_changed) == ("error", 0)
    assert list_overdue_invoices(spark, state_dir).isEmpty()
    assert read_audit_log(spark, state_dir) == [
        ("job_mark_overdue_invoices", "error", "é" * 500)
    ]


def test_concurrent_jobs_both_append_to_audit_log(spark, small_shop, state_dir):
    def mark_overdue_with_concurrent_job(transaction, run_at):
        check_low_stock(spark, small_shop, state_dir)
        return MARK_OVERDUE_JOB.work(transaction, run_at)

    job = replace(MARK_OVERDUE_JOB, work=mark_overdue_with_concurrent_job)
    run_job(open_state(spark, small_shop, state_dir), job, CLOCK)
    assert [message for *_, message in read_audit_log(spark, state_dir)] == [
        "4 new alert(s)",
        "2 invoice(s) marked overdue",
    ]


def test_cleanup_preserves_audit_row_from_concurrent_job(spark, extract, state_dir):
    data = extract(cron_job_logs=[{"run_at": CLOCK - 9 * DAY}, {"job_name": "recent"}])

    def cleanup_with_concurrent_job(transaction, run_at):
        result = CLEANUP_JOB.work(transaction, run_at)
        check_low_stock(spark, data, state_dir)
        return result

    run_job(
        open_state(spark, data, state_dir),
        replace(CLEANUP_JOB, work=cleanup_with_concurrent_job),
        CLOCK,
    )
    assert [name for name, *_ in read_audit_log(spark, state_dir)] == [
        "recent",
        "job_check_low_stock",
        "job_cleanup",
    ]


def test_rate_update_retries_after_write_conflict_with_cleanup(
    spark, extract, state_dir
):
    pair = {"base_currency": "AAA", "quote_currency": "THB"}
    data = extract(
        exchange_rates=[{**pair, "fetched_at": CLOCK - days * DAY} for days in (40, 1)]
    )
    attempts = []

    def update_with_concurrent_cleanup(transaction, run_at):
        attempts.append(UPDATE_RATES_JOB.work(transaction, run_at))
        if len(attempts) == 1:
            cleanup_history(spark, data, state_dir)
        return attempts[-1]

    state = open_state(spark, data, state_dir)
    run = run_job(
        state, replace(UPDATE_RATES_JOB, work=update_with_concurrent_cleanup), CLOCK
    )
    assert (run.status, run.rows_changed, len(attempts)) == ("success", 1, 2)
    assert values(state.read(EXCHANGE_RATES), "fetched_at") == [CLOCK - DAY, CLOCK]
    assert [name for name, *_ in read_audit_log(spark, state_dir)] == [
        "job_cleanup",
        "job_update_exchange_rates",
    ]


def test_summary_overflow_rolls_back_and_next_job_runs(spark, small_shop, state_dir):
    original_summary = values(refresh_daily_sales_summary(spark, small_shop, state_dir))
    orders_df = create_df(
        spark,
        SALES_ORDERS,
        [{"order_no": f"BIG{n}", "total_amount": "999999999999"} for n in range(101)],
    )
    runs_df = maintain_with_orders(
        StateStore(spark, state_dir),
        orders_df,
        [REFRESH_SUMMARY_JOB, MARK_OVERDUE_JOB],
        CLOCK,
    )
    failed, succeeded = values(runs_df.drop("run_at"))
    assert (
        failed[:4] == ("job_daily_sales_summary", "error", 0, None)
        and "numeric overflow" in failed[4]
    )
    assert succeeded == (
        "job_mark_overdue_invoices",
        "success",
        2,
        "2 invoice(s) marked overdue",
        None,
    )
    assert values(list_sales_summary(spark, state_dir)) == original_summary


def test_cycle_continues_after_job_failure(spark, extract):
    data = extract(sales_orders=[{"total_amount": "999999999999.99"}] * 101)
    statuses = dict(values(run_maintenance_cycle(spark, data), "job_name", "status"))
    assert (
        statuses.pop("job_daily_sales_summary") == "error"
        and list(statuses.values()) == ["success"] * 5
    )


def test_failed_cleanup_rolls_back_and_raises_without_logging(
    spark, extract, state_dir
):
    data = extract(cron_job_logs=[{"job_name": "old", "run_at": CLOCK - 9 * DAY}])
    # Deliberately corrupt the table to make the cleanup fail.
    Path(data, "exchange_rates.parquet").write_text("this is not Parquet")
    with pytest.raises(Exception, match="exchange_rates"):
        cleanup_history(spark, data, state_dir)
    assert read_audit_log(spark, state_dir) == [("old", "success", None)]


def test_purge_retains_unfinished_runs_and_writes_no_audit_row(
    spark, extract, state_dir
):
    expired_ts = CLOCK - 99 * DAY
    data = extract(
        job_run_details=[
            {"start_time": expired_ts},
            {"end_time": expired_ts},
            {"end_time": CLOCK - 7 * DAY},
        ]
    )
    assert values(purge_run_details(spark, data, state_dir), "id") == [1, 3]
    assert values(purge_run_details(spark, data, state_dir), "id") == [1, 3]
    assert read_audit_log(spark, state_dir) == []


def test_rate_archive_is_unaffected_by_retention_cleanup(spark, extract, state_dir):
    times = ["2025-05-01 10:00", "2025-05-31 10:00", "2025-05-31 14:00"]
    pair = {"base_currency": "AAA", "quote_currency": "THB"}
    data = extract(exchange_rates=[{**pair, "fetched_at": at(time)} for time in times])
    archived = values(archive_daily_rates(spark, data, state_dir))
    assert values(cleanup_history(spark, data, state_dir), "id") == [3]
    assert values(archive_daily_rates(spark, data, state_dir)) == archived


def test_invoice_settlement_and_alert_resolution_are_idempotent_in_cycle(
    spark, extract, state_dir
):
    data = extract(
        invoices=[{}, {}],
        payments=[{}],
        products=[{}],
        inventory=[{"quantity": 11}],
        stock_alerts=[{"product_id": 1, "warehouse": "MAIN"}] * 2,
    )
    run_maintenance_cycle(
        spark, data, state_dir, jobs=[SETTLE_INVOICES_JOB, RESOLVE_ALERTS_JOB] * 2
    )
    assert [message for _, _, message in read_audit_log(spark, state_dir)] == [
        "1 invoice(s) marked paid",
        "2 alert(s) resolved",
        "0 invoice(s) marked paid",
        "0 alert(s) resolved",
    ]


def test_recovery_ignores_uncommitted_files_from_interrupted_run(
    spark, small_shop, state_dir
):
    new_logs_df = resume_after_outage(spark, small_shop, state_dir)
    assert new_logs_df.count() == 7
    overdue_logs_df = new_logs_df.filter(F.col("job_name") == MARK_OVERDUE_JOB.name)
    assert values(overdue_logs_df, "run_at", "message") == [
        (CLOCK + 3 * DAY, "2 invoice(s) marked overdue")
    ]
    (uncommitted_dir,) = StateStore(spark, state_dir).obsolete_folders(INVOICES)
    assert spark.read.parquet(uncommitted_dir).count() == 5


def test_due_runs_are_sorted_by_time_with_rates_before_cleanup():
    assert [
        (job.name, f"{due:%H:%M}")
        for job, due in get_due_runs(at("2025-07-01 01:00:01"), at("2025-07-01 02:00"))
    ] == [
        ("job_update_exchange_rates", "02:00"),
        ("job_check_low_stock", "02:00"),
        ("job_cleanup", "02:00"),
    ]
    assert len(get_due_runs(at("2025-07-01"), at("2025-07-02 23:59"))) == 2 * (
        24 + 24 + 4
    )
    assert get_due_runs(at("2025-07-01 00:01"), at("2025-07-01 00:29")) == []
