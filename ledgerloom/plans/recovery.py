"""Simulate failures on real tables to inspect the state left by a crash or bad input data."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP
from ledgerloom.jobs.invoices import MARK_OVERDUE_JOB
from ledgerloom.jobs.rates import UPDATE_RATES_JOB
from ledgerloom.jobs.retention import CLEANUP_JOB
from ledgerloom.jobs.runner import Job
from ledgerloom.jobs.sales_summary import REFRESH_SUMMARY_JOB
from ledgerloom.jobs.stock_alerts import CHECK_STOCK_JOB
from ledgerloom.operators.changes import union_by_name, apply_defaults
from ledgerloom.plans.cycle import run_sequentially
from ledgerloom.schema import CRON_JOB_LOGS, SALES_ORDERS
from ledgerloom.sources.intake import create_state
from ledgerloom.sources.state import StateStore


def resume_after_outage(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
    downtime: timedelta = timedelta(days=3),
) -> DataFrame:
    """Interrupt a cycle mid-job, restart after ``downtime``, and return the new audit rows.

    The rate and summary jobs complete. The invoice job simulates a crash by writing its files without
    committing them, so it leaves no changes or audit row. The restart recovers from the state directory alone
    and runs each job once: runs missed during the downtime are not backfilled.

    The simulation runs jobs at timestamps after ``clock``, so it rejects a ``state_dir`` that already contains tables.
    """
    state = create_state(spark, data_dir, state_dir)
    initial_log = state.read(CRON_JOB_LOGS)
    completed_runs = run_sequentially(
        state, [(UPDATE_RATES_JOB, clock), (REFRESH_SUMMARY_JOB, clock)]
    )
    MARK_OVERDUE_JOB.work(state.begin(), clock)

    recovered_state = StateStore(spark, str(state.location))
    jobs = (
        UPDATE_RATES_JOB,
        REFRESH_SUMMARY_JOB,
        MARK_OVERDUE_JOB,
        CHECK_STOCK_JOB,
        CLEANUP_JOB,
    )
    resumed_runs = run_sequentially(
        recovered_state, [(job, clock + downtime) for job in jobs]
    )
    new_audit_rows = _get_new_audit_rows(
        recovered_state, initial_log, union_by_name(completed_runs, resumed_runs)
    )
    return new_audit_rows.select(
        "job_name", "run_at", "status", "message", "table_rows"
    )


def maintain_with_orders(
    state: StateStore, orders: DataFrame, jobs: Sequence[Job], clock: datetime
) -> DataFrame:
    """Append orders with generated ids, run the jobs, and return the new audit rows. Order numbers must be new.

    A job that fails on the data makes no changes and reports its ``error_message``; the remaining jobs still run.
    """
    initial_log = state.read(CRON_JOB_LOGS)
    with state.transaction() as transaction:
        orders_with_ids = transaction.with_new_ids(
            SALES_ORDERS, orders, SALES_ORDERS.unique_key
        )
        transaction.append(
            SALES_ORDERS, apply_defaults(orders_with_ids, SALES_ORDERS, clock)
        )
    report = run_sequentially(state, [(job, clock) for job in jobs])
    return _get_new_audit_rows(state, initial_log, report).select(
        "job_name",
        "run_at",
        "status",
        "rows_changed",
        F.when(F.col("status") == "success", F.col("message")).alias("success_message"),
        F.when(F.col("status") == "error", F.col("message")).alias("error_message"),
    )


def _get_new_audit_rows(
    state: StateStore, initial_log: DataFrame, report: DataFrame
) -> DataFrame:
    """Return the audit rows added since ``initial_log``, joined with each run's row counts."""
    new_audit_rows = state.read(CRON_JOB_LOGS).join(
        initial_log, ["id", "run_at"], "anti"
    )
    return new_audit_rows.join(
        report.drop("status", "message"), ["job_name", "run_at"], "left"
    )
