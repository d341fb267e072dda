"""Incrementally maintain one state directory across a series of extracts."""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs.runner import Job
from ledgerloom.plans.cycle import run_cycle
from ledgerloom.session import run_concurrently
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.scratch import temporary_path


def maintain_extracts(
    spark: SparkSession,
    extracts: Sequence[tuple[str, datetime]],
    jobs: Sequence[Job],
    state_dir: str | None = None,
) -> DataFrame:
    """Ingest each extract, oldest first, and run the jobs at its timestamp. Changes from earlier runs are preserved.

    Returns one row per run, with its changed row count and the target table's resulting row and distinct id counts.
    """
    state_dir = state_dir or temporary_path(spark, "state")
    report = []
    for data_dir, clock in extracts:
        state = open_state(spark, data_dir, state_dir)
        rows_changed = {
            run.job_name: run.rows_changed for run in run_cycle(state, jobs, clock)
        }
        table_counts = run_concurrently(
            spark, _count_rows_and_ids, [state.read(job.table) for job in jobs]
        )
        for job, counts in zip(jobs, table_counts):
            report.append(
                {
                    "job_name": job.name,
                    "run_at": clock,
                    "rows_changed": rows_changed[job.name],
                    **counts,
                }
            )
    return spark.createDataFrame(pa.Table.from_pylist(report))


def _count_rows_and_ids(rows: DataFrame) -> dict[str, int]:
    return (
        rows.agg(
            F.count("*").alias("table_rows"),
            F.count_distinct("id").alias("distinct_ids"),
        )
        .first()
        .asDict()
    )
