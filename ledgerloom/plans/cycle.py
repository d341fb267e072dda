"""Orchestrate the maintenance jobs, either at a single run timestamp or on their schedules."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.clock import EXTRACT_TIMESTAMP, UTC
from ledgerloom.jobs.invoices import MARK_OVERDUE_JOB, SETTLE_INVOICES_JOB
from ledgerloom.jobs.rates import UPDATE_RATES_JOB
from ledgerloom.jobs.retention import CLEANUP_JOB, PURGE_RUNS_JOB
from ledgerloom.jobs.runner import Job, JobRun, run_job, run_jobs_concurrently
from ledgerloom.jobs.sales_summary import REFRESH_SUMMARY_JOB
from ledgerloom.jobs.stock_alerts import CHECK_STOCK_JOB, RESOLVE_ALERTS_JOB
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import StateStore
from ledgerloom.timetable import JOB_SCHEDULES

# Jobs due at the same time run in this order, so rates roll forward before cleanup can delete a pair's latest rate.
SCHEDULED_JOBS = {
    "update-exchange-rates": UPDATE_RATES_JOB,
    "daily-sales-summary": REFRESH_SUMMARY_JOB,
    "mark-overdue-invoices": MARK_OVERDUE_JOB,
    "check-low-stock": CHECK_STOCK_JOB,
    "cleanup": CLEANUP_JOB,
    "purge-cron-run-details": PURGE_RUNS_JOB,
}
MAINTENANCE_JOBS = tuple(SCHEDULED_JOBS.values())
JOBS_BY_NAME = {
    job.name: job
    for job in (*MAINTENANCE_JOBS, SETTLE_INVOICES_JOB, RESOLVE_ALERTS_JOB)
}

# The first night after the extract, from the first hourly run to the last daily one.
NIGHT_START = datetime(2025, 7, 1, 0, tzinfo=UTC)
NIGHT_END = datetime(2025, 7, 1, 3, tzinfo=UTC)

_RUN_REPORT_SCHEMA = pa.schema(
    {
        "job_name": pa.string(),
        "run_at": pa.timestamp("us", "UTC"),
        "status": pa.string(),
        "rows_changed": pa.int64(),
        "message": pa.string(),
        "table_rows": pa.int64(),
    }
)


def build_run_report(
    spark: SparkSession, runs: Sequence[JobRun], row_counts: Sequence[int] = ()
) -> DataFrame:
    """Build one row per run: ``job_name``, ``run_at``, ``status``, ``rows_changed``, ``message`` and ``table_rows``."""
    rows = [
        {**vars(run), "table_rows": row_count}
        for run, row_count in zip_longest(runs, row_counts)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _RUN_REPORT_SCHEMA))


def run_sequentially(
    state: StateStore, scheduled_runs: Iterable[tuple[Job, datetime]]
) -> DataFrame:
    """Run jobs in sequence with their run timestamps. Each job reads the tables committed by the previous one.

    Returns the ``build_run_report`` output. ``table_rows`` is the row count of the job's target table after the run.
    """
    runs, row_counts = [], []
    for job, clock in scheduled_runs:
        runs.append(run_job(state, job, clock))
        row_counts.append(state.read(job.table).count())
    return build_run_report(state.spark, runs, row_counts)


def run_cycle(state: StateStore, jobs: Sequence[Job], clock: datetime) -> list[JobRun]:
    """Run jobs with a shared run timestamp, the exchange rate job first and the rest in the given order.

    Consecutive jobs with different target tables run concurrently. Cleanup waits for all preceding jobs,
    since it prunes the audit log that they write to.
    """
    batches: list[list[Job]] = [[]]
    for job in sorted(jobs, key=lambda job: job.name != UPDATE_RATES_JOB.name):
        if job.name == CLEANUP_JOB.name or any(
            job.table == other.table for other in batches[-1]
        ):
            batches.append([])
        batches[-1].append(job)
    return [
        run for batch in batches for run in run_jobs_concurrently(state, batch, clock)
    ]


def run_maintenance_cycle(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
    jobs: Sequence[Job] = MAINTENANCE_JOBS,
) -> DataFrame:
    """Run the jobs with a shared run timestamp and report each job's status, changed row count and log message.

    An error in the rate, summary, invoice or stock job is logged and does not stop the others.
    """
    report = build_run_report(
        spark, run_cycle(open_state(spark, data_dir, state_dir), jobs, clock)
    )
    return report.select("job_name", "status", "rows_changed", "message")


def get_due_runs(start: datetime, end: datetime) -> list[tuple[Job, datetime]]:
    """Return the scheduled runs from ``start`` to ``end`` inclusive, in chronological order."""
    runs = [
        (job, run_at)
        for name, job in SCHEDULED_JOBS.items()
        for run_at in JOB_SCHEDULES[name].due_times(start, end)
    ]
    return sorted(runs, key=lambda run: run[1])


def run_nightly_schedule(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    start: datetime = NIGHT_START,
    end: datetime = NIGHT_END,
) -> DataFrame:
    """Execute all runs scheduled in the interval without waiting, using each scheduled time as the run timestamp."""
    report = run_sequentially(
        open_state(spark, data_dir, state_dir), get_due_runs(start, end)
    )
    return report.select("job_name", "run_at", "rows_changed", "table_rows")
