"""Delete history older than its retention period. Rows exactly at the cutoff are retained."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP
from ledgerloom.jobs.runner import Job, run_job
from ledgerloom.operators.changes import union_by_name, older_than
from ledgerloom.reports.rates import latest_rates
from ledgerloom.schema import CRON_JOB_LOGS, EXCHANGE_RATES, JOB_RUN_DETAILS, Table
from ledgerloom.session import run_concurrently
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import Transaction
from ledgerloom.sources.tables import scan_table

LOG_RETENTION_DAYS = 7
RATE_RETENTION_DAYS = 30
RUN_RETENTION_DAYS = 7


def trim_history(
    transaction: Transaction,
    clock: datetime,
    log_days: int = LOG_RETENTION_DAYS,
    rate_days: int = RATE_RETENTION_DAYS,
) -> DataFrame:
    """Delete expired audit rows and rates, even a currency pair's last rate, and compact the audit log.

    Returns the ``table_name``, ``id`` and ``row_time`` of the remaining rows.
    """
    retention = {
        CRON_JOB_LOGS: ("run_at", log_days),
        EXCHANGE_RATES: ("fetched_at", rate_days),
    }

    def delete_expired(table: Table) -> DataFrame:
        time_column, days = retention[table]
        rows = transaction.delete(table, older_than(time_column, clock, days))
        return rows.select(
            F.lit(table.name).alias("table_name"),
            "id",
            F.col(time_column).alias("row_time"),
        )

    remaining = run_concurrently(transaction.spark, delete_expired, retention)
    if transaction.owns(CRON_JOB_LOGS):
        transaction.compact(CRON_JOB_LOGS)
    return union_by_name(*remaining)


def purge_runs(
    transaction: Transaction, clock: datetime, days: int = RUN_RETENTION_DAYS
) -> DataFrame:
    """Delete expired runs based on end time. Unfinished runs are retained regardless of start time."""
    return transaction.delete(JOB_RUN_DETAILS, older_than("end_time", clock, days))


CLEANUP_JOB = Job(
    "job_cleanup",
    EXCHANGE_RATES,
    trim_history,
    "old logs and fx history trimmed",
    logs_errors=False,
)
PURGE_RUNS_JOB = Job(
    "purge_run_details", JOB_RUN_DETAILS, purge_runs, message=None, logs_errors=False
)


def cleanup_history(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
    log_days: int = LOG_RETENTION_DAYS,
    rate_days: int = RATE_RETENTION_DAYS,
) -> DataFrame:
    """Apply retention to the audit log and rate history in one transaction, and return the remaining rows."""
    job = CLEANUP_JOB.configured(log_days=log_days, rate_days=rate_days)
    return run_job(open_state(spark, data_dir, state_dir), job, clock).rows


def purge_run_details(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
    days: int = RUN_RETENTION_DAYS,
) -> DataFrame:
    """Purge the scheduler's run history and return the remaining rows. Writes no audit row."""
    return run_job(
        open_state(spark, data_dir, state_dir),
        PURGE_RUNS_JOB.configured(days=days),
        clock,
    ).rows


def expiring_rate_pairs(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXTRACT_TIMESTAMP,
    notice_days: int = 7,
) -> DataFrame:
    """Return the currency pairs whose latest quote expires within ``notice_days``.

    The rate job only updates existing pairs, so a pair is lost permanently unless a newer quote arrives before
    cleanup deletes its last one. ``expired`` is true if the quote is already past the retention cutoff.
    """
    latest = latest_rates(scan_table(spark, data_dir, EXCHANGE_RATES))
    expiring = latest.filter(
        older_than("fetched_at", clock, RATE_RETENTION_DAYS - notice_days)
    )
    return expiring.withColumn(
        "expired", older_than("fetched_at", clock, RATE_RETENTION_DAYS)
    )
