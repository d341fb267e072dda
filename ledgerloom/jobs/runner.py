"""Run jobs, committing each run's changes and audit row atomically."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.clock import to_utc
from ledgerloom.schema import CRON_JOB_LOGS, LOG_MESSAGE_LENGTH, Table
from ledgerloom.session import attempt_concurrently
from ledgerloom.sources.state import StateStore, Transaction, retry_on_conflict

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A maintenance job.

    ``work`` applies changes to ``table`` and returns the job's output rows. ``message`` is the audit message
    template, with ``{count}`` for the number of changed rows; a job without one writes no audit row.
    If ``logs_errors`` is true, failures are recorded in the audit log instead of being raised.
    """

    name: str
    table: Table
    work: Callable[[Transaction, datetime], DataFrame]
    message: str | None
    logs_errors: bool = True

    def configured(self, **options) -> "Job":
        """Return a copy of the job with extra keyword arguments bound to ``work``."""
        return replace(self, work=partial(self.work, **options))


@dataclass(frozen=True)
class JobRun:
    """The result of a job run.

    ``changes`` counts rows by table and change type; unlike ``rows_changed`` it includes the audit
    row. ``rows`` is the output of the job's ``work``, or ``None`` on failure.
    """

    job_name: str
    run_at: datetime
    status: str
    rows_changed: int
    message: str | None
    changes: Counter[tuple[str, str]]
    rows: DataFrame | None


def run_job(state: StateStore, job: Job, clock: datetime) -> JobRun:
    """Run a job on the stored tables. If it fails, none of its changes are committed.

    On a write conflict, such as between the hourly rate job and cleanup, the run is retried on the latest snapshot.
    """
    return _commit_job(state, job, clock, lambda: _execute_job(state, job, clock))


def run_jobs_concurrently(
    state: StateStore, jobs: Sequence[Job], clock: datetime
) -> list[JobRun]:
    """Run jobs concurrently, then commit them in order. The jobs must not read each other's tables."""
    attempts = attempt_concurrently(
        state.spark, lambda job: _execute_job(state, job, clock), jobs
    )
    return [
        _commit_job(state, job, clock, attempt.result)
        for job, attempt in zip(jobs, attempts)
    ]


def _execute_job(
    state: StateStore, job: Job, clock: datetime
) -> tuple[Transaction, DataFrame]:
    transaction = state.begin()
    return transaction, job.work(transaction, clock)


def _commit_job(
    state: StateStore,
    job: Job,
    clock: datetime,
    first_attempt: Callable[[], tuple[Transaction, DataFrame]],
) -> JobRun:
    """Commit the transaction from ``first_attempt`` with its audit row, or only an error row if it raises."""

    def commit(
        transaction: Transaction,
        status: str,
        message: str | None,
        rows: DataFrame | None,
    ) -> JobRun:
        run = JobRun(
            job.name,
            to_utc(clock),
            status,
            transaction.changes.total(),
            message,
            transaction.changes,
            rows,
        )
        transaction.commit(
            last_step=partial(append_audit_row, run=run) if message else None
        )
        return run

    attempts = chain([first_attempt], repeat(partial(_execute_job, state, job, clock)))

    def commit_next_attempt() -> JobRun:
        transaction, rows = next(attempts)()
        message = job.message and job.message.format(count=transaction.changes.total())
        return commit(transaction, "success", message, rows)

    try:
        return retry_on_conflict(commit_next_attempt)
    except Exception as error:
        if not job.logs_errors:
            raise
        logger.exception("%s failed at %s", job.name, clock)
        return commit(
            state.begin(),
            "error",
            (str(error).strip() or type(error).__name__)[:LOG_MESSAGE_LENGTH],
            None,
        )


def append_audit_row(transaction: Transaction, run: JobRun) -> None:
    """Append a row for the job run to the audit log."""
    row_id = transaction.free_ids(CRON_JOB_LOGS).first
    row = transaction.spark.range(row_id, row_id + 1, numPartitions=1).withColumns(
        {
            name: F.lit(getattr(run, name))
            for name in ("job_name", "run_at", "status", "message")
        }
    )
    transaction.append(CRON_JOB_LOGS, row)
