"""Job monitoring reports based on the audit log and the scheduler's run history."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP, to_utc
from ledgerloom.functions.dates import (
    floor_timestamp,
    timestamp_lit,
    to_micros,
    utc_date,
)
from ledgerloom.operators.changes import union_by_name
from ledgerloom.operators.ordered import with_preceding_aggregates
from ledgerloom.schema import CRON_JOB_LOGS, JOB_RUN_DETAILS
from ledgerloom.sources.tables import scan_table, scan_tables
from ledgerloom.timetable import JOB_SCHEDULES

# Site-specific instances of a job append this suffix to the job name.
_SITE_SUFFIX_PATTERN = r"-s[0-9]+\z"


def is_error() -> Column:
    """Return a predicate that matches audit log entries with an error status."""
    return F.col("status") == "error"


def compute_daily_health(logs: DataFrame) -> DataFrame:
    """Compute run and error counts, error rate, last success time and last error message per job and UTC day."""
    return logs.groupBy("job_name", utc_date("run_at").alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(is_error()).alias("errors"),
        (F.count_if(is_error()) / F.count("*")).alias("error_rate"),
        F.max(F.when(F.col("status") == "success", F.col("run_at"))).alias(
            "last_success_at"
        ),
        F.max(F.when(is_error(), F.struct("run_at", "id", "message")))["message"].alias(
            "last_error"
        ),
    )


def job_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily health metrics for each job; see ``compute_daily_health``."""
    return compute_daily_health(scan_table(spark, data_dir, CRON_JOB_LOGS))


def find_failure_streaks(logs: DataFrame) -> DataFrame:
    """Find each job's streaks of consecutive errors and the time it recovered from each.

    Uses gaps and islands: a streak's errors and its recovery row share the same count of preceding non-error runs.
    """
    non_error_counter = {"good_runs_before": (~is_error()).cast("int")}
    failed_at = F.when(is_error(), F.col("run_at"))
    return (
        with_preceding_aggregates(
            logs.drop("message"),
            ["job_name"],
            ["run_at", "id"],
            total=non_error_counter,
        )
        .groupBy("job_name", "good_runs_before")
        .agg(
            F.min(F.struct("run_at", "id"))["id"].alias("first_id"),
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("ended_at"),
            F.count(failed_at).alias("errors"),
            F.max(F.when(~is_error(), F.col("run_at"))).alias("recovered_at"),
        )
        .filter(F.col("errors") > 0)
        .drop("good_runs_before")
    )


def job_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consecutive job failures and their recovery times; see ``find_failure_streaks``."""
    return find_failure_streaks(scan_table(spark, data_dir, CRON_JOB_LOGS))


def with_schedule(runs: DataFrame, start: datetime) -> DataFrame:
    """Filter to scheduled jobs, adding ``period`` (micros) and ``first_due`` from ``start`` (epoch micros)."""
    schedules = [
        F.struct(
            F.unix_micros(timestamp_lit(schedule.first_due(start))).alias("first_due"),
            F.lit(to_micros(schedule.every)).alias("period"),
        )
        for schedule in JOB_SCHEDULES.values()
    ]
    schedules_by_name = F.map_from_arrays(
        F.lit(list(JOB_SCHEDULES)), F.array(*schedules)
    )
    schedule = schedules_by_name[F.regexp_replace("jobname", _SITE_SUFFIX_PATTERN, "")]
    return runs.filter(schedule.isNotNull()).withColumns(
        {name: schedule[name] for name in ("first_due", "period")}
    )


def compute_schedule_status(runs: DataFrame, clock: datetime) -> DataFrame:
    """Return each scheduled job's interval, latest run as of ``clock``, and next due time.

    ``behind`` is true if the job has not started since its previous due time.
    """
    has_started = F.col("start_time") <= timestamp_lit(clock)
    last_due = F.timestamp_micros(F.col("first_due") - F.col("period"))
    return (
        with_schedule(runs, clock)
        .groupBy("jobname", "first_due", "period")
        .agg(
            F.max(F.when(has_started, F.struct("start_time", "id", "status"))).alias(
                "last_run"
            )
        )
        .select(
            "jobname",
            (F.col("period") / to_micros(timedelta(minutes=1)))
            .cast("int")
            .alias("every_minutes"),
            F.col("last_run.start_time").alias("last_started_at"),
            F.col("last_run.status").alias("last_status"),
            F.timestamp_micros("first_due").alias("next_due_at"),
            F.coalesce(F.col("last_run.start_time") < last_due, F.lit(True)).alias(
                "behind"
            ),
        )
    )


def list_job_schedule(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACT_TIMESTAMP
) -> DataFrame:
    """List scheduled jobs across all sites and whether each is behind schedule; see ``compute_schedule_status``."""
    return compute_schedule_status(scan_table(spark, data_dir, JOB_RUN_DETAILS), clock)


def find_missed_runs(runs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Find due times in ``[start, end)`` for which the job did not start before the next due time.

    The sizes of the collected sets are bounded by the schedule, not by the number of runs.
    """
    first_due = F.col("first_due")
    period = F.col("period")
    run_start_micros = F.unix_micros("start_time")
    end_inclusive = F.unix_micros(timestamp_lit(end)) - 1
    slot_start = run_start_micros - F.pmod(run_start_micros - first_due, period)
    return (
        with_schedule(runs, start)
        .filter(first_due <= end_inclusive)
        .groupBy("jobname", "first_due", "period")
        .agg(
            F.collect_set(
                F.when(slot_start.between(first_due, end_inclusive), slot_start)
            ).alias("served")
        )
        .withColumn(
            "due",
            F.explode(
                F.array_except(F.sequence(first_due, end_inclusive, period), "served")
            ),
        )
        .select("jobname", F.timestamp_micros("due").alias("due_at"))
    )


def missed_job_runs(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXTRACT_TIMESTAMP,
    days: int = 7,
) -> DataFrame:
    """Report runs missed in the one-week retention window, which are never backfilled; see ``find_missed_runs``."""
    return find_missed_runs(
        scan_table(spark, data_dir, JOB_RUN_DETAILS),
        to_utc(clock) - timedelta(days=days),
        clock,
    )


def match_runs_to_logs(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Count the audit log entries that each run's job wrote during the run, and classify the outcome.

    Avoids a range join by subtracting the cumulative log count at each run's start from the count at its
    end, so the cost does not depend on run duration or overlap.
    """
    start_event, log_event, end_event = -1, 0, 1
    can_match = F.col("jobname").isNotNull() & (
        F.col("start_time") <= F.col("end_time")
    )
    run_boundaries = runs.filter(can_match).select(
        F.expr("'job_' || replace(jobname, '-', '_')").alias("job_name"),
        F.stack(
            F.lit(2), "start_time", F.lit(start_event), "end_time", F.lit(end_event)
        ).alias("run_at", "side"),
        "id",
    )
    log_entries = logs.select(
        "job_name", "run_at", F.lit(log_event).alias("side"), "id", "status"
    )
    counters = {
        "log_rows": (F.col("side") == log_event).cast("int"),
        "error_rows": is_error().cast("int"),
    }
    log_counts = (
        with_preceding_aggregates(
            union_by_name(run_boundaries, log_entries),
            ["job_name"],
            ["run_at", "side", "id"],
            total=counters,
        )
        .filter(F.col("side") != log_event)
        .groupBy("id")
        .agg(*(F.sum(F.col("side") * F.col(name)).alias(name) for name in counters))
    )
    verdict = (
        F.when(F.col("end_time").isNull(), "unfinished")
        .when(F.col("status") == "failed", "failed")
        .when(F.col("error_rows") > 0, "swallowed_error")
        .when(F.col("log_rows") == 0, "unlogged")
        .otherwise("ok")
    )
    runs_with_counts = runs.join(log_counts, "id", "left").fillna(0, list(counters))
    return runs_with_counts.select(
        F.col("id").alias("run_id"), "jobname", *counters, verdict.alias("verdict")
    )


def reconcile_runs_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that swallowed an error or wrote no log entries; see ``match_runs_to_logs``."""
    return match_runs_to_logs(
        *scan_tables(spark, data_dir, JOB_RUN_DETAILS, CRON_JOB_LOGS)
    )


def compute_hourly_peak_concurrency(runs: DataFrame) -> DataFrame:
    """Compute peak concurrency and when it was first reached, for each UTC hour in which a run starts.

    Uses a sweep line: start events increment a running count and end events decrement it. Ends sort first
    on equal timestamps, so the count at a timestamp's last start is exactly the number of active runs.
    """
    events = runs.filter(F.col("start_time") < F.col("end_time")).select(
        F.stack(F.lit(2), "start_time", F.lit(1), "end_time", F.lit(-1)).alias(
            "at", "step"
        ),
        "id",
    )
    start_events = with_preceding_aggregates(
        events, [], ["at", "step", "id"], total={"others": F.col("step")}
    ).filter(F.col("step") == 1)
    return start_events.groupBy(
        floor_timestamp("at", timedelta(hours=1)).alias("hour_start")
    ).agg(
        F.count("*").alias("runs_started"),
        (F.max("others") + 1).alias("peak_running"),
        F.min_by("at", F.struct(-F.col("others"), "at")).alias("peak_at"),
    )


def peak_run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent runs per hour; see ``compute_hourly_peak_concurrency``."""
    return compute_hourly_peak_concurrency(scan_table(spark, data_dir, JOB_RUN_DETAILS))
