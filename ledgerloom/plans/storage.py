"""Compaction and cleanup plans that keep the state directory efficient to scan and free of obsolete files."""

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import get_utc_date, get_utc_midnight
from ledgerloom.jobs.retention import CLEANUP_JOB, PURGE_RUNS_JOB
from ledgerloom.jobs.runner import run_job
from ledgerloom.operators.changes import union_by_name
from ledgerloom.plans.cycle import NIGHT_START, get_due_runs
from ledgerloom.schema import (
    CRON_JOB_LOGS,
    EXCHANGE_RATES,
    INVOICES,
    JOB_RUN_DETAILS,
    SALES_ORDERS,
    Table,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.intake import create_state, open_state
from ledgerloom.sources.layout import PARTITION_COLUMN, partition_date
from ledgerloom.sources.state import StateStore

_HISTORY_TABLES = (SALES_ORDERS, INVOICES, EXCHANGE_RATES, CRON_JOB_LOGS)
_EXPIRING_TABLES = (CRON_JOB_LOGS, EXCHANGE_RATES, JOB_RUN_DETAILS)
_FIRST_NIGHT = get_utc_date(NIGHT_START)


def partition_history_tables(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Partition orders, invoices, exchange rates and audit logs by period, sorted by lookup key.

    Jobs and merges preserve this layout. Rerunning only compacts data appended since the last run. Returns the row
    count, id range and partition for each table and day, read back from the stored files.
    """
    state = open_state(spark, data_dir, state_dir)
    with state.transaction() as transaction:
        run_concurrently(spark, transaction.compact, _HISTORY_TABLES)
    period_start = F.regexp_extract(
        "_metadata.file_path", f"/{PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
    ).try_cast("date")
    table_dfs = [
        spark.read.schema(table.ddl)
        .parquet(*transaction.paths(table))
        .select(F.lit(table.name), partition_date(table), period_start, "id")
        .toDF("table_name", "row_date", "period_start", "id")
        for table in _HISTORY_TABLES
    ]
    daily_groups = union_by_name(*table_dfs).groupBy(
        "table_name", "row_date", "period_start"
    )
    return daily_groups.agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def reclaim_expired_history(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    start: date = _FIRST_NIGHT,
    nights: int = 3,
    grace_seconds: int = 0,
) -> DataFrame:
    """Copy logs, rates and job runs to a new state directory, run nightly retention jobs, and reclaim storage.

    A directory is deleted only after its replacement has been published for ``grace_seconds``. Returns, per night and
    table, the deleted and retained row counts, plus the total rows and bytes in all files still on storage.
    """
    state = create_state(spark, data_dir, state_dir)
    report = []
    with state.transaction() as transaction:
        run_concurrently(spark, transaction.compact, _EXPIRING_TABLES)
    for run_date in (start + timedelta(days=offset) for offset in range(nights)):
        due_runs = get_due_runs(
            get_utc_midnight(run_date), get_utc_midnight(run_date + timedelta(days=1))
        )
        runs = [
            run_job(state, job, clock)
            for job, clock in due_runs
            if job in (CLEANUP_JOB, PURGE_RUNS_JOB)
        ]
        state.reclaim(timedelta(seconds=grace_seconds))
        storage_stats = run_concurrently(
            spark, lambda table: _measure_storage(state, table), _EXPIRING_TABLES
        )
        for table, stats in zip(_EXPIRING_TABLES, storage_stats):
            rows_deleted = sum(run.changes[table.name, "deleted"] for run in runs)
            report.append(
                {
                    "run_date": run_date,
                    "table_name": table.name,
                    "rows_deleted": rows_deleted,
                    **stats,
                }
            )
    return spark.createDataFrame(pa.Table.from_pylist(report))


def list_obsolete_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List directories that no table in the state store references, for external cleanup between runs."""
    state = StateStore(spark, data_dir)
    names = state.versions.latest()[1].get("tables", {})
    rows = [
        {"table_name": name, "folder": path}
        for name in names
        for path in state.obsolete_folders(Table(name, ()))
    ]
    schema = pa.schema({"table_name": pa.string(), "folder": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _measure_storage(state: StateStore, table: Table) -> dict[str, int]:
    def read_all_files(file_format: str, schema: str | None = None) -> DataFrame:
        return state.spark.read.load(
            str(state.location / table.name),
            file_format,
            schema,
            recursiveFileLookup=True,
        )

    return {
        "rows_kept": state.read(table).count(),
        "rows_in_files": read_all_files("parquet", table.ddl).count(),
        "bytes_in_files": read_all_files("binaryFile")
        .agg(F.zeroifnull(F.sum("length")))
        .first()[0],
    }
